"""Simplification of long polylines stored as one row per vertex."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import spread

VERTICES_PER_PIECE = 20_000
VERTICES_PER_BATCH = 2_000


def douglas_peucker(
    points: np.ndarray, is_endpoint: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of points to keep, such that each dropped point is within `tolerance` of its simplified segment.

    `points` holds the vertices of many concatenated lines as complex numbers, and `is_endpoint` marks each line's first
    and last vertex. Each iteration splits every segment that still exceeds the tolerance at its farthest point.
    """
    keep = is_endpoint.copy()
    pending_idx = np.flatnonzero(~keep)
    while len(pending_idx):
        kept_idx = np.flatnonzero(keep)
        segment = np.searchsorted(kept_idx, pending_idx)
        start = points[kept_idx[segment - 1]]
        chord = points[kept_idx[segment]] - start
        offset = points[pending_idx] - start
        projection = np.divide(
            offset, chord, out=np.zeros_like(offset), where=chord != 0
        ).real.clip(0, 1)
        distance = np.abs(offset - projection * chord)

        max_distance = np.zeros(len(kept_idx))
        np.maximum.at(max_distance, segment, distance)
        needs_split = max_distance[segment] > tolerance
        farthest = np.flatnonzero(needs_split & (distance == max_distance[segment]))
        keep[
            pending_idx[farthest[np.unique(segment[farthest], return_index=True)[1]]]
        ] = True
        pending_idx = pending_idx[needs_split & ~keep[pending_idx]]
    return keep


def simplify_lines(
    vertices: DataFrame, vertex_count: int, line_col: str, tolerance: float
) -> DataFrame:
    """Simplify each line identified by `line_col` and return the retained vertices with an `is_last` flag.

    `vertices` has `vertex_count` rows with `lon`, `lat` and a one-based `seq`. Long lines are split into pieces with
    shared endpoints and short lines are batched, so each UDF call receives a similar, bounded number of vertices.
    """

    def simplify_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by(
            [(column, "ascending") for column in (line_col, "piece", "seq")]
        )
        lines, pieces, seq, lon, lat = (
            batch[column].to_numpy()
            for column in (line_col, "piece", "seq", "lon", "lat")
        )
        is_piece_end = np.append(
            (lines[1:] != lines[:-1]) | (pieces[1:] != pieces[:-1]), True
        )
        keep = douglas_peucker(
            lon + 1j * lat, is_piece_end | np.roll(is_piece_end, 1), tolerance
        )
        # Deduplicate vertices shared by two pieces: only the later piece emits them.
        is_owner = (seq - 1) // VERTICES_PER_PIECE == pieces
        return (
            batch.drop_columns(["piece", "bundle"])
            .append_column("is_last", pa.array(is_piece_end))
            .filter(keep & is_owner)
        )

    owner_piece = F.floor((F.col("seq") - 1) / VERTICES_PER_PIECE)
    prev_vertex_piece = F.floor(
        F.greatest(F.col("seq") - 2, F.lit(0)) / VERTICES_PER_PIECE
    )
    return (
        vertices.withColumn(
            "piece", F.explode(F.sequence(prev_vertex_piece, owner_piece))
        )
        .withColumn(
            "bundle",
            F.pmod(
                F.xxhash64(line_col, "piece"), vertex_count // VERTICES_PER_BATCH + 1
            ),
        )
        .transform(spread, "bundle")
        .groupBy("bundle")
        .applyInArrow(
            simplify_batch,
            vertices.withColumn("is_last", F.lit(True)).schema.toNullable(),
        )
    )
