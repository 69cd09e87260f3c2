"""Elias-Fano coding: stores ``n`` sorted integers up to ``u`` in about ``2 + log2(u / n)`` bits each.

The low bits of each value are bit-packed as is. The high bits of value ``i``, plus ``i``, give the position
of the ``i``-th set bit in a bit vector, so decoding them is a select query on that vector.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from hazeline.llm.ragged import lengths_to_offsets

# Header fields: number of values, size of the upper bit vector in bytes, and low bits per value.
_HEADER = struct.Struct("<IIB")
_BLOCK_BYTES = 64
_CHUNK_SIZE = 2**14


@dataclass(frozen=True)
class EliasFano:
    """A compressed, non-decreasing sequence of fewer than 2**32 unsigned 64-bit integers.

    ``ones_before`` is the select index: a 32-bit cumulative popcount for every 512 bits of ``upper``.
    """

    size: int
    low_bits: int
    lower: np.ndarray
    upper: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode ``values``, which must be sorted in ascending order."""
        values, size = values.astype("<u8"), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the numbers must be in ascending order")
        max_value = int(values.max(initial=0))
        low_bits = max(0, (max_value // max(size, 1)).bit_length() - 1)
        lower = np.unpackbits(
            values.view(np.uint8).reshape(size, 8),
            axis=1,
            count=low_bits,
            bitorder="little",
        )
        n_blocks = ((max_value >> low_bits) + size) // (8 * _BLOCK_BYTES) + 1
        bitmap = np.zeros((n_blocks, 8 * _BLOCK_BYTES), bool)
        bitmap.flat[(values >> low_bits).astype(np.int64) + np.arange(size)] = True
        upper = np.packbits(bitmap, axis=1, bitorder="little")
        ones_before = lengths_to_offsets(bitmap.sum(axis=1))[:-1]
        return cls(
            size,
            low_bits,
            np.packbits(lower, bitorder="little"),
            upper,
            ones_before.astype("<u4"),
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialize the output of ``to_bytes`` from ``stream``, without consuming any trailing bytes."""
        size, upper_bytes, low_bits = _HEADER.unpack(stream.read(_HEADER.size))
        lower = np.frombuffer(stream.read(-(-size * low_bits // 8)), np.uint8)
        upper = np.frombuffer(stream.read(upper_bytes), np.uint8).reshape(
            -1, _BLOCK_BYTES
        )
        return cls(
            size,
            low_bits,
            lower,
            upper,
            np.frombuffer(stream.read(4 * len(upper)), "<u4"),
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, upper bit vector and select index, in that order."""
        header = _HEADER.pack(self.size, self.upper.size, self.low_bits)
        return (
            header
            + self.lower.tobytes()
            + self.upper.tobytes()
            + self.ones_before.tobytes()
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        if ((indices < 0) | (indices >= self.size)).any():
            raise IndexError(f"there are only {self.size} numbers")
        chunks = np.array_split(indices, len(indices) // _CHUNK_SIZE + 1)
        return np.concatenate(
            [self._high(chunk) << self.low_bits | self._low(chunk) for chunk in chunks]
        )

    def _low(self, indices: np.ndarray) -> np.ndarray:
        positions = indices[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = (self.lower[positions >> 3] >> (positions & 7) & 1).astype(np.uint64)
        return (bits << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1)

    def _high(self, indices: np.ndarray) -> np.ndarray:
        """Decode the high bits with a select query per index: locate the block, then the byte, then the bit."""
        block = np.searchsorted(self.ones_before, indices, side="right") - 1
        ones_to_skip = (indices - self.ones_before[block])[:, None]
        popcounts = np.bitwise_count(self.upper[block])
        is_skipped = np.cumsum(popcounts, axis=1, dtype=np.int16) <= ones_to_skip
        byte = is_skipped.sum(axis=1)
        ones_to_skip -= (popcounts * is_skipped).sum(
            axis=1, keepdims=True, dtype=np.int64
        )
        bits = np.unpackbits(
            self.upper[block, byte][:, None], axis=1, bitorder="little"
        )
        bit = (np.cumsum(bits, axis=1, dtype=np.int16) <= ones_to_skip).sum(axis=1)
        return (8 * (block * _BLOCK_BYTES + byte) + bit - indices).astype(np.uint64)
