"""Arrow and NumPy helpers for ragged arrays: many short sequences stored in one flat array.

Sequence `i` of a ragged array is `values[offsets[i]:offsets[i + 1]]`.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20
# Per-row overhead added to the text size, so that batches of tiny rows are also bounded.
ROW_BYTES = 512


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal on all `keys`."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total weight, excluding the last item, is less than `limit`."""
    return itertools.starmap(
        slice,
        itertools.pairwise(
            run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
        ),
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `limit` bytes of `column`, to bound memory use during processing."""
    for batch in batches:
        for rows in slice_by_weight(
            pc.binary_length(batch[column]).to_numpy() + ROW_BYTES, limit
        ):
            yield batch[rows]


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with the offsets."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array containing the raw bytes of each sequence."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def as_objects(strings: pa.Array) -> np.ndarray:
    """Convert to a NumPy array of Python strings or bytes. Much faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False)


class Chunks:
    """Dictionary-encoded text chunks, for computing a result once per distinct chunk and mapping it back by position."""

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, is_chunk_start: np.ndarray
    ) -> None:
        """Split `data` before each byte where `is_chunk_start` is true. Chunks never cross text boundaries."""
        boundaries = np.append(is_chunk_start, True)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        encoded = binary_array(data, boundaries).dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self._uses = encoded.indices
        self._text_offsets = np.searchsorted(boundaries, offsets)

    def substitute(self, replacements: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Replace each distinct chunk with its entry in `replacements` and return the new texts' bytes and offsets."""
        data, offsets = flat_bytes(replacements.take(self._uses))
        return data, offsets[self._text_offsets]
