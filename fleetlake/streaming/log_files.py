"""Tail plain-text log files that may be appended to, renamed or truncated.

Files are identified by a fingerprint of the content read so far, not by name. A changed file that still matches the
fingerprint stored for its path has been appended to. One that matches the fingerprint of a file missing from its path
is that file, renamed or copied. Any other file is new and is read from the start.

Copy-and-truncate rotation is not atomic, so a batch may run between the two steps. A file such as `app.log.1` that only
duplicates a prefix of `app.log` is therefore marked as a *copy* and skipped. The copy replaces the original once that
is gone, and is read from the start if it turns out to differ.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import fill_null
from fleetlake.operators.joins import spread
from fleetlake.operators.ranking import first_per_group
from fleetlake.sources import log_files
from fleetlake.sources.changed_files import changed_files
from fleetlake.sources.log_files import (
    FILE_KEY,
    LINE_SCHEMA,
    READ_PROGRESS_COLUMNS,
    FileNaming,
    by_instance_folder,
)
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.tables import literal_table
from fleetlake.sources.workspace import materialize, output_folder
from fleetlake.streaming.runner import SINGLE_PASS, StreamOptions, run_stream

# A file keeps the name under which it was first seen, and `file_no` numbers the files that have had that name.
_FILE_ID_COLUMNS = [*FILE_KEY, "file_no"]
_POSITION_COLUMNS = [
    *_FILE_ID_COLUMNS,
    "uri",
    "opening",
    "fingerprint",
    "bytes_read",
    "lines_read",
    "is_copy",
]
_POSITION_SCHEMA = """
    file_no bigint, uri string, opening binary, fingerprint binary, bytes_read bigint, lines_read bigint,
    is_copy boolean"""
# The sequence number or date that log rotation appends to a file name.
_ROTATION_SUFFIX = r"[._-][0-9][0-9._-]*\z"


def _file_digest(digest_fn: Callable[..., bytes | None], *arg_cols: str) -> Column:
    """Apply `digest_fn` to the file at each row's `uri` and the values of `arg_cols`; null if the file is missing."""

    def digest_uri(uri: str, *values: object) -> bytes | None:
        try:
            with log_files.open_log(uri) as file:
                return digest_fn(file, *values)
        except FileNotFoundError:
            return None

    @F.arrow_udf("binary")
    def compute_digests(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(digest_uri, *(column.to_pylist() for column in columns)), pa.binary()
        )

    return compute_digests.asNondeterministic()("uri", *arg_cols)


def _filter_by_fingerprint(candidates: DataFrame) -> DataFrame:
    """Return the candidate positions whose fingerprint matches the file at `uri`."""
    actual_fingerprint = _file_digest(log_files.fingerprint_of, "bytes_read")
    return materialize(
        spread(candidates[_POSITION_COLUMNS], "uri").filter(
            actual_fingerprint == F.col("fingerprint")
        )
    )


def _resolve_current_uris(known_positions: DataFrame, changed: DataFrame) -> DataFrame:
    """Return the known positions with `uri` set to each file's current location, or null if that is unknown."""
    unchanged = known_positions.filter("uri IS NOT NULL").join(
        changed, "uri", "left_anti"
    )
    unmoved = unchanged.unionByName(
        _filter_by_fingerprint(
            known_positions.join(changed["uri", "opening"], ["uri", "opening"])
        )
    )
    missing = known_positions.join(unmoved, _FILE_ID_COLUMNS, "left_anti").drop("uri")
    unmatched_files = changed.join(unmoved, "uri", "left_anti").select(
        "instance", "opening", "uri"
    )
    # Files with identical content are matched one-to-one in name order.
    fingerprint_window = Window.partitionBy("instance", "fingerprint")
    is_pair = F.dense_rank().over(
        fingerprint_window.orderBy("uri")
    ) == F.dense_rank().over(fingerprint_window.orderBy(*FILE_KEY, F.desc("file_no")))
    matches = _filter_by_fingerprint(
        missing.join(unmatched_files, ["instance", "opening"])
    ).withColumn("is_pair", is_pair)
    moved = first_per_group(
        matches.filter("is_pair"), ["uri"], [F.desc("bytes_read")]
    ).select(*_FILE_ID_COLUMNS, "uri")
    return materialize(
        unmoved.unionByName(missing.join(moved, _FILE_ID_COLUMNS, "left"))
    )


def _resolve_current_uris_with_copies(
    known_positions: DataFrame, changed: DataFrame
) -> DataFrame:
    """Like `_resolve_current_uris`, but stop tracking a copy once it is missing or has replaced its original."""
    originals = _resolve_current_uris(known_positions.filter("NOT is_copy"), changed)
    copies = known_positions.filter("is_copy")
    if copies.isEmpty():
        return originals
    remaining_copies = (
        _resolve_current_uris(copies, changed)
        .filter("uri IS NOT NULL")
        .join(originals, "uri", "left_anti")
    )
    return materialize(originals.unionByName(remaining_copies))


def _skip_copied_files(
    positions: DataFrame, previous_positions: DataFrame
) -> DataFrame:
    """Move the position of each copy to its end, and that of a file which is no copy after all back to its start."""
    original_uri = F.regexp_replace("uri", _ROTATION_SUFFIX, "")
    is_rotated = original_uri != F.col("uri")
    is_candidate = F.expr("length > bytes_read") & (
        F.col("is_copy") | F.expr("bytes_read = 0") & is_rotated
    )
    candidates = positions.filter(is_candidate)
    if candidates.isEmpty():
        return positions
    end_position = {
        "bytes_read": F.col("length"),
        "fingerprint": _file_digest(log_files.fingerprint_of, "length"),
    }
    skipped = materialize(spread(candidates, "uri").withColumns(end_position))
    candidates_by_original = skipped.filter(is_rotated).withColumn("uri", original_uri)
    verified_copies = _filter_by_fingerprint(
        candidates_by_original.join(positions.select("uri"), "uri", "left_semi")
    )
    # A copy lacks anything logged after it was made, so it may end before its original's read offset.
    missing_originals = previous_positions.join(
        positions.filter("uri IS NULL")[_FILE_ID_COLUMNS], _FILE_ID_COLUMNS, "left_semi"
    )
    orphaned = candidates_by_original.join(
        missing_originals.selectExpr("uri", "opening", "bytes_read AS reached"),
        ["uri", "opening"],
    )
    copy_ids = verified_copies[_FILE_ID_COLUMNS].union(
        orphaned.filter("is_copy AND length <= reached")[_FILE_ID_COLUMNS]
    )

    # An original may have been listed as shorter than its copy. Bytes skipped in the copy must be read from the original.
    copied_lengths = verified_copies.groupBy("uri").agg(
        F.max("bytes_read").alias("copied")
    )
    non_candidates = positions.filter(~fill_null(is_candidate, False)).join(
        copied_lengths, "uri", "left"
    )
    start_position = {
        "bytes_read": F.lit(0),
        "fingerprint": F.lit(None),
        "is_copy": F.lit(False),
    }
    return materialize(
        non_candidates.withColumn("length", F.greatest("length", "copied"))
        .drop("copied")
        .unionByName(
            skipped.join(copy_ids, _FILE_ID_COLUMNS, "left_semi").withColumn(
                "is_copy", F.lit(True)
            )
        )
        .unionByName(
            candidates.join(copy_ids, _FILE_ID_COLUMNS, "left_anti").withColumns(
                start_position
            )
        )
    )


def _resolve_positions(previous_positions: DataFrame, changed: DataFrame) -> DataFrame:
    """Return the read position of every known or new file, with the `length` of those that have changed."""
    changed = materialize(
        spread(changed, "uri").withColumn("opening", _file_digest(log_files.opening_of))
    )
    known_positions = (
        previous_positions
        if previous_positions.isEmpty()
        else _resolve_current_uris_with_copies(previous_positions, changed)
    )
    new_files = (
        changed.filter("opening IS NOT NULL")
        .join(known_positions, "uri", "left_anti")
        .drop("length")
    )
    file_key_window = Window.partitionBy(*FILE_KEY)
    position_exprs = {
        "file_no": F.coalesce(
            "file_no", F.max("file_no").over(file_key_window) + 1, F.lit(0)
        ),
        "is_copy": fill_null("is_copy", False),
        "bytes_read": fill_null("bytes_read", 0),
        "lines_read": fill_null(F.max("lines_read").over(file_key_window), 0),
    }
    positions = known_positions.unionByName(
        new_files, allowMissingColumns=True
    ).withColumns(position_exprs)
    return _skip_copied_files(
        materialize(positions.join(changed["uri", "length"], "uri", "left")),
        previous_positions,
    )


def _advance_positions(positions: DataFrame, lines: DataFrame) -> DataFrame:
    """Advance the read positions past `lines`, omitting files from which nothing has been read yet."""
    last_position = F.max(
        F.struct(
            F.expr("line_no AS lines_read"),
            F.expr("next_offset AS bytes_read"),
            "fingerprint",
        )
    )
    progress = positions.join(
        lines.groupBy(*_FILE_ID_COLUMNS).agg(last_position.alias("last")),
        _FILE_ID_COLUMNS,
        "left",
    )
    position_exprs = {
        name: F.coalesce(f"last.{name}", name)
        for name in ("lines_read", "bytes_read", "fingerprint")
    }
    return progress.withColumns(position_exprs).filter("bytes_read > 0")[
        _POSITION_COLUMNS
    ]


def tail_log_files(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    pace: StreamOptions = SINGLE_PASS,
    naming: FileNaming = by_instance_folder,
) -> DataFrame:
    """Append lines from new and growing files under `root` to the `lines` table exactly once, and return all lines.

    Only changed files are opened. Read positions are stored in a partition of the same table, so lines and positions
    are committed atomically, and a restart at any point neither loses nor duplicates a line.

    A log may be rotated within its instance, by rename or by copy-and-truncate. The rest of the old file and then the
    new file keep the log's name and continue its line numbering, while `byte_offset` restarts. A copy that is seen
    before its original is truncated adds no lines, provided that its name is the original's followed by a number or
    a date. Compressed files are ignored.
    """
    folder = output_folder(spark, out_dir, "raw-logs")
    table = StoredTable(
        folder / "lines", partition_by=["kind"], sort_by=[*FILE_KEY, "line_no"]
    )
    is_line_partition = "kind=line".__eq__
    is_position_partition = "kind=position".__eq__

    def process_batch(changed: DataFrame, batch_id: int) -> None:
        positions = _resolve_positions(
            table.read(is_position_partition)[_POSITION_COLUMNS], changed
        )
        lines = log_files.read_new_lines(positions)
        new_lines = lines.drop(*READ_PROGRESS_COLUMNS).withColumn("kind", F.lit("line"))
        updated_positions = _advance_positions(positions, lines).withColumn(
            "kind", F.lit("position")
        )
        table.replace(
            new_lines.unionByName(updated_positions, allowMissingColumns=True),
            is_position_partition,
        )

    table.create(
        literal_table(spark, [], f"{LINE_SCHEMA}, kind string, {_POSITION_SCHEMA}")
    )
    run_stream(
        log_files.with_file_key(changed_files(spark, root), naming),
        process_batch,
        folder,
        pace,
        [table],
    )
    return table.read(is_line_partition).select(
        *FILE_KEY, "line_no", "byte_offset", "line_text"
    )
