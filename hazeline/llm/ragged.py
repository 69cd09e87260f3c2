"""Ragged arrays: variable-length sequences stored in one flat array for vectorized NumPy operations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Create a zero-copy view of the bytes in a string or binary array. The input must not contain nulls."""
        _, offsets, data = (binary_array := texts.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_code_points(cls, texts: pa.Array) -> RaggedArray:
        """Convert strings to rows of Unicode code points. The input must not contain nulls."""
        utf32_bytes = str(cls.of_bytes(texts).values, "utf-8").encode("utf-32-le")
        return cls.of_lengths(
            np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy()
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Convert an Arrow list array, treating null lists as empty rows."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
        """Return one row for each half-open range ``[start, end)`` of ``values``."""
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, ends - starts)], ends - starts
        )

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        return self.spans(self.offsets[indices], self.offsets[indices + 1])

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        """Return a new array with the rows of ``other`` appended."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def joined(self, bounds: np.ndarray) -> RaggedArray:
        """Concatenate the rows in ``[bounds[i], bounds[i + 1])`` into output row ``i``."""
        return RaggedArray(self.values, self.offsets[bounds])

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values within each row by a boolean ``mask``, preserving the number of rows."""
        return RaggedArray.of_lengths(
            self.values[mask],
            RaggedArray(mask, self.offsets).reduce(np.add, np.int64(0)),
        )

    def reduce(self, operation: np.ufunc, fill_value: np.generic) -> np.ndarray:
        """Reduce each row to one value. Empty rows get ``fill_value``, which also sets the result dtype."""
        result = np.full(len(self), fill_value)
        is_nonempty = self.lengths > 0
        result[is_nonempty] = operation.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=result.dtype
        )
        return result

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self, dtype: str | None = None) -> pa.Array:
        """Return each row's raw bytes as an Arrow binary value, first casting the values to ``dtype`` if given."""
        data = np.ascontiguousarray(self.values, dtype)
        buffers = [None, pa.py_buffer(self.offsets * data.itemsize), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )
