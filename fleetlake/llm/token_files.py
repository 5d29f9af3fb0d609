"""Store token ids in flat, memory-mappable binary files for training, with Elias-Fano encoded document boundaries.

A folder contains shards of consecutive documents, sorted by ascending document id:

- `shard-N.bin`: the concatenated token ids, as little-endian unsigned integers of 2 or 4 bytes.
- `shard-N.idx`: `MAGIC`, one byte giving the integer width, and two `EliasFano` sequences: the document ids and the
  document boundaries in the `.bin` file. Together they take two or three bytes per document.
- `manifest.json`: one line per shard, including its global token offset. Written last.
"""

import bisect
import itertools
import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from fleetlake.llm import ragged
from fleetlake.llm.corpus import select_document_texts
from fleetlake.llm.elias_fano import EliasFano
from fleetlake.llm.ordering import range_partition_id
from fleetlake.llm.tokenizing import DocumentTokenizer
from fleetlake.sources import task_files
from fleetlake.sources.files import SharedPath
from fleetlake.sources.workspace import shuffle_partitions

MAGIC = b"TOKENEF1"
MANIFEST = "manifest.json"
DOCUMENTS_PER_SELECT = 8192

_SHARD_SCHEMA = "shard int, first_doc_id bigint, n_docs bigint, n_tokens bigint"


def _shard_uri(folder_uri: str, shard: int) -> str:
    return f"{folder_uri}/shard-{shard:06}"


class TokenShard:
    """Random-access reader for one shard. Does not decompress the index or require a Spark session."""

    def __init__(self, folder_uri: str, shard: int) -> None:
        self._uri = _shard_uri(folder_uri, shard)
        with task_files.open_stream(f"{self._uri}.idx") as index_file:
            if index_file.read(len(MAGIC)) != MAGIC:
                raise ValueError(f"{self._uri}.idx is not a token index")
            self.dtype = np.dtype(f"<u{index_file.read(1)[0]}")
            self.doc_ids = EliasFano.read(index_file)
            self.boundaries = EliasFano.read(index_file)

    def ids_between(self, start: int, end: int) -> np.ndarray:
        with task_files.open_file(f"{self._uri}.bin") as token_file:
            data = token_file.read_at(
                (end - start) * self.dtype.itemsize, start * self.dtype.itemsize
            )
        return np.frombuffer(data, self.dtype, end - start)

    def document(self, doc_id: int) -> np.ndarray:
        """Return a document's token ids, or raise KeyError if it is not in this shard."""
        rank = bisect.bisect_left(self.doc_ids, doc_id)
        if rank == len(self.doc_ids) or self.doc_ids[rank] != doc_id:
            raise KeyError(doc_id)
        return self.ids_between(self.boundaries[rank], self.boundaries[rank + 1])

    def scan(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all document ids and their boundaries, in groups whose tokens fit in a small batch."""
        for start in range(0, len(self.doc_ids), DOCUMENTS_PER_SELECT):
            ranks = np.arange(
                start, min(start + DOCUMENTS_PER_SELECT, len(self.doc_ids)) + 1
            )
            doc_ids = self.doc_ids.select(ranks[:-1])
            boundaries = self.boundaries.select(ranks)
            for group in ragged.slice_by_weight(
                np.diff(boundaries) * self.dtype.itemsize, ragged.BATCH_BYTES
            ):
                yield doc_ids[group], boundaries[group.start : group.stop + 1]


def write_token_files(
    docs: DataFrame,
    out_dir: str,
    tokenizer_file: str | Path,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Tokenize each document's `text`, append `end_id`, and write the token ids to the new folder `out_dir`.

    Null or empty text yields only `end_id`, and empty input yields an empty manifest. Writes at most `shards` shards,
    by default one per shuffle partition. Each shard's content is determined before it is written, so task retries
    are idempotent.
    """
    spark = docs.sparkSession
    texts = select_document_texts(docs)
    folder = SharedPath(spark, out_dir)
    folder_uri = task_files.create_folder(folder)
    tokenizer = DocumentTokenizer(spark, tokenizer_file, end_id)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = ragged.split_batches(batches, "text")
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        doc_ids, lengths = [], []
        with task_files.published(f"{_shard_uri(folder_uri, shard)}.bin") as token_file:
            for batch in itertools.chain([first_batch], batches):
                token_ids, offsets = tokenizer.encode(batch["text"])
                token_file.write(token_ids)
                doc_ids.append(batch["doc_id"].to_numpy().copy())
                lengths.append(np.diff(offsets))
        doc_ids = np.concatenate(doc_ids)
        boundaries = ragged.lengths_to_offsets(np.concatenate(lengths))
        with task_files.published(f"{_shard_uri(folder_uri, shard)}.idx") as index_file:
            index_file.write(MAGIC + bytes([tokenizer.dtype.itemsize]))
            index_file.write(
                EliasFano.encode(doc_ids).to_bytes()
                + EliasFano.encode(boundaries).to_bytes()
            )
        stats = {
            "first_doc_id": doc_ids[:1],
            "n_docs": [len(doc_ids)],
            "n_tokens": boundaries[-1:],
        }
        yield pa.record_batch({"shard": pa.array([shard], pa.int32()), **stats})

    shards = shards or shuffle_partitions(spark)
    partitioned = texts.withColumn(
        "shard", range_partition_id(texts, ["doc_id"], shards)
    ).repartitionById(shards, "shard")
    shard_stats = sorted(
        partitioned.sortWithinPartitions("doc_id")
        .mapInArrow(write_shard, _SHARD_SCHEMA)
        .collect()
    )
    starts = itertools.accumulate((shard.n_tokens for shard in shard_stats), initial=0)
    lines = (
        json.dumps({**shard.asDict(), "start": start})
        for shard, start in zip(shard_stats, starts, strict=False)
    )
    (folder / MANIFEST).publish_text("".join(f"{line}\n" for line in lines))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian unsigned 32-bit integers, regardless of the on-disk width.
    """
    folder_uri = task_files.to_qualified_uri(SharedPath(spark, folder))

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            shard = TokenShard(folder_uri, entry["shard"])
            for doc_ids, boundaries in shard.scan():
                token_ids = shard.ids_between(boundaries[0], boundaries[-1]).astype(
                    "<u4"
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": entry["start"] + boundaries[:-1],
                        "n_tokens": np.diff(boundaries),
                        "ids": ragged.binary_array(
                            token_ids, boundaries - boundaries[0]
                        ),
                    }
                )

    manifest = spark.read.json(
        f"{folder}/{MANIFEST}", "shard int, start bigint", mode="FAILFAST"
    )
    partitioned = manifest.repartitionById(shuffle_partitions(spark), "shard")
    return partitioned.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
