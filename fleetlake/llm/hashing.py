"""Vectorized 64-bit fingerprints of words and word n-grams for batches of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetlake.llm.ragged import as_objects, lengths_to_offsets

# The multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIX = np.uint64(0x94D049BB133111EB)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets of the texts in that array."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    vocabulary = as_objects(encoded.dictionary.cast(pa.large_binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        hashes[encoded.indices.to_numpy()],
        lengths_to_offsets(is_word)[split.offsets.to_numpy()],
    )


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    mixed = first * _GOLDEN_RATIO + second
    mixed ^= mixed >> 30
    mixed *= _FIRST_MIX
    mixed ^= mixed >> 27
    mixed *= _SECOND_MIX
    return mixed ^ (mixed >> 31)


def sliding_reduce(
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Reduce each sliding window of `width` values in O(log(width)) passes.

    The halves passed to `merge` may overlap. With `combine`, the result is a fingerprint of each window.
    """
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = merge(values[:-step], values[step:])
        covered += step
    return values


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and sequence index of each window of `width` values that fits within one sequence."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    sequence_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        np.arange(len(sequence_ids))
        + (offsets - lengths_to_offsets(counts))[sequence_ids],
        sequence_ids,
    )
