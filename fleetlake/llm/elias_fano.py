"""Elias-Fano encoding: stores n sorted integers up to u in about 2 + log2(u / n) bits each, with random access.

The low bits of the values are bit-packed. The high bits are unary-encoded in a bit vector, where the value at index i
sets bit `high + i`. Reading value i requires finding the i-th set bit (a select query), using a rank directory that
stores the number of set bits before each block of the vector.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO, Self

import numpy as np

BLOCK_BITS = 512

# Header fields: value count, base (first) value, low bits per value, bit vector block count.
_HEADER_FORMAT = "<IqBI"


@dataclass(frozen=True)
class EliasFano:
    count: int
    base: int
    low_bits: int
    lows: np.ndarray
    blocks: np.ndarray
    directory: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode a non-empty, non-decreasing array of 64-bit integers."""
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must not descend")
        count = len(values)
        offsets = (values - values[:1]).view(np.uint64)
        low_bits = max((int(offsets[-1]) // count).bit_length() - 1, 0)
        lows = np.unpackbits(
            offsets.view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
        )[:, :low_bits]
        positions = (offsets >> low_bits).astype(np.int64) + np.arange(count)
        bit_vector = np.zeros((positions[-1] // BLOCK_BITS + 1, BLOCK_BITS), bool)
        bit_vector.flat[positions] = True
        popcounts = bit_vector.sum(axis=1)
        return cls(
            count,
            int(values[0]),
            low_bits,
            np.packbits(lows, bitorder="little"),
            np.packbits(bit_vector, axis=1, bitorder="little"),
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the values at the given zero-based ranks. Each lookup costs one directory search and one block scan."""
        if ((ranks < 0) | (ranks >= self.count)).any():
            raise IndexError(f"there are {self.count} values")
        block = np.searchsorted(self.directory, ranks, side="right") - 1
        prefix_popcounts = np.unpackbits(
            self.blocks[block], axis=1, bitorder="little"
        ).cumsum(axis=1, dtype=np.int16)
        bit_in_block = (
            prefix_popcounts > (ranks - self.directory[block]).astype(np.int16)[:, None]
        ).argmax(axis=1)
        offsets = (block * BLOCK_BITS + bit_in_block - ranks).astype(
            np.uint64
        ) << self.low_bits
        for bit in range(self.low_bits):
            bit_index = ranks * self.low_bits + bit
            offsets |= (self.lows[bit_index >> 3] >> (bit_index & 7) & 1).astype(
                np.uint64
            ) << bit
        return offsets.view(np.int64) + self.base

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, rank: int) -> int:
        return int(self.select(np.array([rank]))[0])

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT, self.count, self.base, self.low_bits, len(self.blocks)
        )
        return (
            header
            + self.lows.tobytes()
            + self.blocks.tobytes()
            + self.directory.tobytes()
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> Self:
        count, base, low_bits, block_count = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )

        def read_array(dtype: str, size: int) -> np.ndarray:
            return np.frombuffer(
                stream.read(size * np.dtype(dtype).itemsize), dtype, size
            )

        lows = read_array("u1", (count * low_bits + 7) // 8)
        blocks = read_array("u1", block_count * BLOCK_BITS // 8).reshape(
            block_count, -1
        )
        return cls(count, base, low_bits, lows, blocks, read_array("<u4", block_count))
