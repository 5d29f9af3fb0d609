"""All-to-all exchange of many small records, serialized in batches (*parcels*) to reduce the number of shuffled rows.

With one parcel per sender and receiver pair, the parcel count would be quadratic in the corpus size. Records are
instead routed through the nodes (*stations*) of a butterfly network. A station id has a few digits, and each hop
resolves one more digit of the destination, so a station sends at most `MAX_FAN_OUT` parcels, each combining records
from many senders.
"""

import itertools
import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from fleetlake.llm import ragged

MAX_FAN_OUT = 128
PARCEL_SCHEMA = "station bigint, parcel binary"


def _serialise(batch: pa.RecordBatch) -> bytes:
    """Serialize the row count, then each column. Binary columns store lengths, which compress better than offsets."""
    buffers = [np.int64(len(batch))]
    for column in batch.columns:
        if column.type == pa.binary():
            data, offsets = ragged.flat_bytes(column)
            buffers += [np.diff(offsets).astype(np.int32), data]
        else:
            buffers.append(column.to_numpy())
    # Compress each buffer as a separate zstd frame so the entropy coding adapts to its data.
    compressor = zstandard.ZstdCompressor(level=1)
    return b"".join(compressor.compress(buffer.tobytes()) for buffer in buffers)


def _deserialise(parcel: bytes, schema: pa.Schema) -> pa.RecordBatch:
    reader = pa.BufferReader(
        zstandard.ZstdDecompressor()
        .stream_reader(parcel, read_across_frames=True)
        .readall()
    )

    def read_array(dtype: type, count: int) -> np.ndarray:
        return np.frombuffer(reader.read(int(count) * np.dtype(dtype).itemsize), dtype)

    (num_rows,), columns = read_array(np.int64, 1), []
    for arrow_type in schema.types:
        if arrow_type == pa.binary():
            offsets = ragged.lengths_to_offsets(read_array(np.int32, num_rows))
            columns.append(
                ragged.binary_array(read_array(np.uint8, offsets[-1]), offsets)
            )
        else:
            columns.append(read_array(arrow_type.to_pandas_dtype(), num_rows))
    return pa.record_batch(columns, schema)


def pack(batch: pa.RecordBatch, destinations: np.ndarray) -> pa.Table:
    """Serialize records into one `PARCEL_SCHEMA` row per destination, preserving their order.

    Columns must be numeric or binary.
    """
    order = np.argsort(destinations, kind="stable")
    bounds = ragged.run_offsets(destinations[order])
    payloads = [
        _serialise(batch.take(order[start:end]))
        for start, end in itertools.pairwise(bounds)
    ]
    return pa.table(
        {
            "station": destinations[order[bounds[:-1]]].astype(np.int64),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def unpack(parcels: pa.Table, schema: pa.Schema) -> pa.RecordBatch:
    """Deserialize `PARCEL_SCHEMA` rows into a single record batch."""
    batches = [
        _deserialise(parcel, schema) for parcel in ragged.as_objects(parcels["parcel"])
    ]
    return pa.concat_batches([pa.RecordBatch.from_pylist([], schema), *batches])


@dataclass(frozen=True)
class ButterflyNetwork:
    """A butterfly routing network whose station ids have `hops` digits in base `fan_out`."""

    fan_out: int
    hops: int

    @classmethod
    def with_at_least(cls, min_stations: int) -> Self:
        hops = next(
            hops for hops in itertools.count(1) if MAX_FAN_OUT**hops >= min_stations
        )
        return cls(math.ceil(min_stations ** (1 / hops) - 1e-9), hops)

    @property
    def stations(self) -> int:
        return self.fan_out**self.hops

    def next_stations(
        self, current_station: int, destinations: np.ndarray, hop: int
    ) -> np.ndarray:
        """Return the next station on the route from `current_station` to each destination. `hop` is one-based."""
        modulus = self.fan_out**hop
        return current_station // modulus * modulus + destinations % modulus

    def at_stations(self, parcels_df: DataFrame) -> GroupedData:
        return parcels_df.repartition(self.stations, "station").groupBy("station")
