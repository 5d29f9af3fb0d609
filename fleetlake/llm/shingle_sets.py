"""Per-document word shingle sets, in a global frequency order with the rarest shingles first."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from fleetlake.llm import ragged
from fleetlake.llm.blocks import CorpusQuery, run_corpus_query
from fleetlake.llm.hashing import combine, sliding_reduce, word_hashes
from fleetlake.sources.files import SharedPath

BLOCK_BYTES = 8 << 20
# A token stores the shingle hash in this many low bits, and the bit length of its document frequency in the high bits.
HASH_BITS = 57


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles, along with the per-text offsets."""
    words, offsets = word_hashes(pc.ascii_lower(texts))
    hashes = sliding_reduce(combine, words, width) >> (64 - HASH_BITS)
    sets = []
    for start, end in itertools.pairwise(offsets.tolist()):
        if end - start >= width:
            sets.append(np.sort(hashes[start : end - width + 1]))
        else:
            full_text_hash = (
                [xxhash.xxh3_64_intdigest(words[start:end]) >> (64 - HASH_BITS)]
                if start < end
                else []
            )
            sets.append(np.array(full_text_hash, np.uint64))
    shingles = np.concatenate(sets)
    offsets = ragged.lengths_to_offsets(list(map(len, sets)))
    run_starts = ragged.run_offsets(ragged.offsets_to_segment_ids(offsets), shingles)[
        :-1
    ]
    return shingles[run_starts].view(np.int64), np.searchsorted(run_starts, offsets)


def _counter_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return each shingle's counter key: a bucket id followed by the low 32 bits of its hash.

    Key collisions overestimate shingle frequencies, which affects the ordering but not the results.
    """
    return (shingles >> 32) % n_buckets << 32 | shingles & 0xFFFFFFFF


def _sum_counter_bit_lengths(questions: pa.RecordBatch) -> np.ndarray:
    """Sum the counts per counter and return the bit length of that total for each input row."""
    _, inverse = np.unique(questions["counter"].to_numpy(), return_inverse=True)
    _, bit_lengths = np.frexp(np.bincount(inverse, questions["count"].to_numpy()))
    return bit_lengths.astype(np.uint8)[inverse]


def ordered_shingle_sets(
    texts: DataFrame, width: int, min_shared_percent: int, folder: SharedPath
) -> DataFrame:
    """Return each `doc_id` with its shingle set size, `n_shingles`; see `jaccard_components`. `folder` must be new.

    If at least `min_shared_percent` of a set occurs in other documents, `tokens` holds the shared shingles in ascending
    order and `digest` is a hash of the full set, identical for equal sets. Otherwise both columns are null.
    """

    def count_shingles(block: pa.RecordBatch, n_buckets: int) -> list[np.ndarray]:
        keys, counts = np.unique(
            _counter_keys(_hash_shingles(block["text"], width)[0], n_buckets),
            return_counts=True,
        )
        return [
            (keys >> 32).astype(np.int32),
            keys.astype(np.uint32),
            counts.astype(np.uint32),
        ]

    def build_ordered_sets(
        block: pa.RecordBatch, n_buckets: int, bit_lengths: pa.Array
    ) -> pa.Table:
        shingles, offsets = _hash_shingles(block["text"], width)
        _, inverse = np.unique(_counter_keys(shingles, n_buckets), return_inverse=True)
        freq_bits = bit_lengths.to_numpy()[inverse]
        sizes = np.diff(offsets)
        n_shared = np.diff(ragged.lengths_to_offsets(freq_bits > 1)[offsets])
        tokens = [None] * len(sizes)
        digests = [None] * len(sizes)
        for i in np.flatnonzero(
            (100 * n_shared >= min_shared_percent * sizes) & (sizes > 0)
        ):
            doc_slice = slice(offsets[i], offsets[i + 1])
            tokens[i] = np.sort(
                freq_bits[doc_slice].astype(np.int64) << HASH_BITS | shingles[doc_slice]
            )[-n_shared[i] :]
            digests[i] = xxhash.xxh3_128_digest(shingles[doc_slice])
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "tokens": pa.array(tokens, pa.list_(pa.int64())),
            }
        )

    schema = "doc_id bigint, n_shingles bigint, digest binary, tokens array<bigint>"
    request_schema = pa.schema({"counter": pa.uint32(), "count": pa.uint32()})
    query = CorpusQuery(
        request_schema,
        pa.uint8(),
        schema,
        count_shingles,
        _sum_counter_bit_lengths,
        build_ordered_sets,
    )
    return run_corpus_query(texts, folder, BLOCK_BYTES, query)
