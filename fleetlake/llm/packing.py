"""Pack documents into training sequences so that similar documents share a sequence.

Each document becomes a vector of hashed token counts, which is projected to a few dimensions. Sorting by the Hilbert
curve index of that point clusters similar documents without pairwise comparisons. The documents are then concatenated
in curve order and split into sequences, so only the last sequence needs padding.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import ragged
from fleetlake.llm.corpus import select_document_texts
from fleetlake.llm.hilbert import hilbert_keys
from fleetlake.llm.intermediates import intermediate_folder
from fleetlake.llm.ordering import with_running_offset
from fleetlake.llm.tokenizing import DocumentTokenizer
from fleetlake.sources.workspace import write_and_reread

FEATURE_BITS = 10
DIMENSIONS = 4
GRID_BITS = 15
ID_BYTES = 4

# 2 ** 32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PIECE_SCHEMA = """
    doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint,
    curve_key bigint"""


def curve_keys(token_ids: np.ndarray, offsets: np.ndarray, seed: int) -> np.ndarray:
    """Compute the Hilbert curve index of each document. Every document must have at least one token."""
    num_docs = len(offsets) - 1
    num_features = 1 << FEATURE_BITS
    feature_ids = (token_ids * _HASH_MULTIPLIER >> (32 - FEATURE_BITS)).view(np.int32)
    counts = np.bincount(
        ragged.offsets_to_segment_ids(offsets) * num_features + feature_ids,
        minlength=num_docs * num_features,
    )
    # Square roots of relative frequencies give a unit vector and keep frequent tokens from dominating.
    vectors = np.sqrt(
        counts.reshape(num_docs, num_features) / np.diff(offsets)[:, None]
    )
    points = vectors @ np.random.default_rng(seed).standard_normal(
        (num_features, DIMENSIONS)
    )
    # Each coordinate is standard normal. This sigmoid approximates the normal CDF, so the grid is used evenly.
    quantiles = 1 / (1 + np.exp(-1.702 * points))
    return hilbert_keys(
        (quantiles * ((1 << GRID_BITS) - 1)).astype(np.int64), GRID_BITS
    )


def _split_into_pieces(
    docs: pa.RecordBatch, dtype: np.dtype, sequence_length: int
) -> pa.RecordBatch:
    position = docs["position"].to_numpy()
    doc_tokens = docs["doc_tokens"].to_numpy()
    first_sequence = position // sequence_length
    piece_offsets = ragged.lengths_to_offsets(
        (position + doc_tokens - 1) // sequence_length - first_sequence + 1
    )
    doc_indices = ragged.offsets_to_segment_ids(piece_offsets)
    sequence_ids = (
        first_sequence[doc_indices]
        + np.arange(len(doc_indices))
        - piece_offsets[doc_indices]
    )
    start = np.maximum(position[doc_indices], sequence_ids * sequence_length)
    end = np.minimum(
        (position + doc_tokens)[doc_indices], (sequence_ids + 1) * sequence_length
    )
    token_ids = ragged.flat_bytes(docs["ids"])[0].view(dtype).astype(f"<u{ID_BYTES}")
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": start - position[doc_indices],
            "length": end - start,
            "ids": ragged.binary_array(
                token_ids, ragged.lengths_to_offsets(end - start)
            ),
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": sequence_ids,
            "offset": start % sequence_length,
            "curve_key": docs["curve_key"].take(doc_indices),
        }
    )


def pack_along_curve(
    docs_df: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    sequence_length: int = 4096,
    seed: int = 42,
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per piece. Every token is in exactly one piece.

    A document is its tokenized `text` followed by `eos_id`, `doc_tokens` tokens in total; a null or empty text gives
    only the EOS token. A piece covers `length` tokens from `start`, stored in `ids` as little-endian unsigned 32-bit
    integers, and begins at `offset` in sequence `sequence_id`. Sequence ids start at 0 and all but the last are full.

    Documents with the same `curve_key`, such as duplicates, are ordered by `doc_id` and may span any number of
    partitions. Each text is tokenized once, and its token ids are shuffled once.
    """
    spark = docs_df.sparkSession
    tokenizer = DocumentTokenizer(spark, tokenizer_file, eos_id)
    dtype = tokenizer.dtype

    def tokenize_with_curve_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in ragged.split_batches(batches, "text"):
            token_ids, offsets = tokenizer.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "curve_key": curve_keys(token_ids, offsets, seed),
                    "doc_tokens": np.diff(offsets),
                    "ids": ragged.binary_array(token_ids, offsets),
                }
            )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_pieces(batch, dtype, sequence_length)
            for batch in ragged.split_batches(batches, "ids")
        )

    tokenized_df = select_document_texts(docs_df).mapInArrow(
        tokenize_with_curve_keys,
        "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary",
    )
    materialized_df = write_and_reread(
        tokenized_df, intermediate_folder(spark, "tokenised")
    )
    return with_running_offset(
        materialized_df, ["curve_key", "doc_id"], "doc_tokens", "position"
    ).mapInArrow(split_documents, _PIECE_SCHEMA)


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Concatenate pieces from `pack_along_curve` into rows of `sequence_id`, `n_tokens`, `ids`, `doc_ids`, `offsets`.

    `doc_ids` and `offsets` mark document boundaries for attention masks. A short sequence is padded with `pad_id`,
    unless its length is a power of two.
    """
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_ids = F.rpad(
        token_ids,
        sequence_length * ID_BYTES,
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, token_ids)
        .otherwise(padded_ids)
        .alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
