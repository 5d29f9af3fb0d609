"""Hilbert curve indexing, based on J. Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates below 2 ** `bits`. Consecutive indices are adjacent cells.

    The number of dimensions times `bits` must be at most 63.
    """
    axes = cells.T.astype(np.int64)
    # From the coarsest level down, undo the reflection or rotation with which the curve enters each sub-cube.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level & 1).astype(bool)
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    # The interleaved bits are the Gray code of the Hilbert index.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys
