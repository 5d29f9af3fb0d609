"""Corpus-wide lookups for every word or shingle in every document, without shuffling the document text.

A plain join would shuffle one row per occurrence in both directions, and frequent keys would skew individual tasks.
Instead, documents are written once, in blocks. Each block sends requests for its distinct keys only, and each hash
bucket handles the requests from all blocks at once. The stored table is bucketed by block, so only the responses are
shuffled to join them back. A frequent key therefore costs one entry per block. Entries are batched and routed by
`fleetlake.llm.parcels`.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.llm.parcels import (
    MAX_FAN_OUT,
    PARCEL_SCHEMA,
    ButterflyNetwork,
    pack,
    unpack,
)
from fleetlake.llm.ragged import ROW_BYTES, lengths_to_offsets
from fleetlake.sources.files import SharedPath
from fleetlake.sources.workspace import INTERMEDIATE_PARQUET, shuffle_partitions

# Approximate amount of text whose keys are handled by one hash bucket.
TEXT_BYTES_PER_BUCKET = 16 << 20

_ROUTING_FIELDS = (("block", pa.int64()), ("bucket", pa.int32()))
# 2 ** 64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class CorpusQuery:
    """Specification of a corpus-wide lookup. `question` is the request schema and `reply` is the response type.

    - `ask(block, buckets)` returns a block's request columns, preceded by a column of bucket ids that must be ascending.
    - `answer(questions)` receives all requests for one bucket and returns an array of responses.
    - `conclude(block, buckets, replies)` receives the same block and its responses in request order.
      It returns rows with the `result` schema.
    """

    question: pa.Schema
    reply: pa.DataType
    result: str
    ask: Callable[[pa.RecordBatch, int], Sequence[np.ndarray | pa.Array]]
    answer: Callable[[pa.RecordBatch], np.ndarray | pa.Array]
    conclude: Callable[[pa.RecordBatch, int, pa.Array], pa.Table]


def _sort_by_doc_id(block: pa.Table) -> pa.RecordBatch:
    return (
        block.select(["doc_id", "text"])
        .sort_by("doc_id")
        .combine_chunks()
        .to_batches()[0]
    )


def store_in_blocks(
    docs: DataFrame, output_dir: SharedPath, block_bytes: int
) -> DataFrame:
    """Write rows to the new `output_dir`, adding each row's text `size` and a `block` id assigned in input order."""

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        bytes_seen = 0
        for batch in batches:
            sizes = (
                pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
            )
            offsets = bytes_seen + lengths_to_offsets(sizes)
            bytes_seen = offsets[-1]
            block_ids = first_block_id + offsets[:-1] // block_bytes
            yield batch.append_column("size", pa.array(sizes)).append_column(
                "block", pa.array(block_ids)
            )

    spark = docs.sparkSession
    table_name = f"fleetlake_blocks_{uuid.uuid4().hex}"
    blocks = docs.mapInArrow(
        assign_block_ids,
        StructType([*docs.schema]).add("size", "long").add("block", "long"),
    )
    writer = blocks.write.bucketBy(min(shuffle_partitions(spark), 100_000), "block")
    writer.saveAsTable(
        table_name, "parquet", path=str(output_dir), **INTERMEDIATE_PARQUET
    )
    bucketed = spark.table(table_name)
    # Bucketing requires a catalog table. Dropping it is safe: the plan retains the bucket spec and external files remain.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def attach_to_blocks(
    blocks: DataFrame, notes: DataFrame, name: str, keep_all: bool
) -> DataFrame:
    """Join column `name` from `notes` to the documents on `block` and `doc_id`. Only `notes` is shuffled.

    With `keep_all`, this is a left join: unmatched documents are kept with a null value.
    """
    schema = StructType([*blocks.schema, notes.schema[name]]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def join_block(block: pa.Table, block_notes: pa.Table) -> pa.Table:
        indices = pc.index_in(block["doc_id"], block_notes["doc_id"].combine_chunks())
        joined = pa.table(
            [*block.columns, block_notes[name].take(indices)], arrow_schema
        )
        return joined if keep_all else joined.filter(indices.is_valid())

    # `notes` is derived from `blocks`, so alias the join keys to avoid ambiguous column references.
    notes = notes.selectExpr("block AS block", "doc_id AS doc_id", name)
    return (
        blocks.groupBy("block")
        .cogroup(notes.groupBy("block"))
        .applyInArrow(join_block, schema)
    )


def _home_stations(block_ids: np.ndarray, network: ButterflyNetwork) -> np.ndarray:
    """Hash each block id to the network node (station) its requests start from and its responses are routed towards."""
    return (block_ids.view(np.uint64) * _HASH_MULTIPLIER >> 33).view(
        np.int64
    ) % network.stations


def _route_to_buckets(
    network: ButterflyNetwork, here: int, hop: int, questions: pa.RecordBatch
) -> pa.Table:
    return pack(
        questions, network.next_stations(here, questions["bucket"].to_numpy(), hop)
    )


def _route_to_blocks(
    network: ButterflyNetwork, here: int, hop: int, replies: pa.RecordBatch
) -> pa.Table:
    block_ids = replies["block"].to_numpy()
    return pack(
        replies,
        (
            block_ids
            if hop == network.hops
            else network.next_stations(here, _home_stations(block_ids, network), hop)
        ),
    )


def _route_remaining_hops(
    messages: DataFrame,
    network: ButterflyNetwork,
    schema: pa.Schema,
    route: Callable[..., pa.Table],
) -> DataFrame:
    """Route messages that have completed their first hop through the remaining hops."""

    def make_router(hop: int) -> Callable[[pa.Table], pa.Table]:
        return lambda incoming: route(
            network, incoming["station"][0].as_py(), hop, unpack(incoming, schema)
        )

    for hop in range(2, network.hops + 1):
        messages = network.at_stations(messages).applyInArrow(
            make_router(hop), PARCEL_SCHEMA
        )
    return messages


def run_corpus_query(
    docs: DataFrame, staging_dir: SharedPath, block_bytes: int, query: CorpusQuery
) -> DataFrame:
    """Run `query` over rows of `doc_id` and `text`, staging them in the new directory `staging_dir`."""
    blocks = store_in_blocks(docs.select("doc_id", "text"), staging_dir, block_bytes)
    total_bytes = blocks.agg(F.sum("size")).first()[0] or 0
    min_buckets = min(shuffle_partitions(docs.sparkSession), MAX_FAN_OUT)
    network = ButterflyNetwork.with_at_least(
        max(min_buckets, total_bytes // TEXT_BYTES_PER_BUCKET)
    )
    request_schema = pa.schema([*_ROUTING_FIELDS, *query.question])
    response_schema = pa.schema([*_ROUTING_FIELDS, ("reply", query.reply)])

    def build_requests(block: pa.Table) -> pa.Table:
        columns = query.ask(_sort_by_doc_id(block), network.stations)
        block_id = block["block"][:1].to_numpy()
        requests = pa.record_batch(
            [block_id.repeat(len(columns[0])), *columns], request_schema
        )
        return _route_to_buckets(
            network, _home_stations(block_id, network)[0], 1, requests
        )

    def handle_requests(incoming: pa.Table) -> pa.Table:
        requests = unpack(incoming, request_schema)
        responses = pa.record_batch(
            [requests["block"], requests["bucket"], query.answer(requests)],
            response_schema,
        )
        return _route_to_blocks(network, incoming["station"][0].as_py(), 1, responses)

    def finalize_block(block: pa.Table, incoming: pa.Table) -> pa.Table:
        responses = unpack(incoming, response_schema)
        responses = responses["reply"].take(
            np.argsort(responses["bucket"].to_numpy(), kind="stable")
        )
        return query.conclude(_sort_by_doc_id(block), network.stations, responses)

    requests_df = _route_remaining_hops(
        blocks.groupBy("block").applyInArrow(build_requests, PARCEL_SCHEMA),
        network,
        request_schema,
        _route_to_buckets,
    )
    responses_df = network.at_stations(requests_df).applyInArrow(
        handle_requests, PARCEL_SCHEMA
    )
    responses_df = _route_remaining_hops(
        responses_df, network, response_schema, _route_to_blocks
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses_df.groupBy("station"))
        .applyInArrow(finalize_block, query.result)
    )
