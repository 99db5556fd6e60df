"""Ragged NumPy arrays for vectorized text processing, so tasks never loop over words or bytes in Python."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in a flat array: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """Build rows of UTF-8 bytes from an Arrow string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(
            offsets or bytes(8), np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def reduce(
        self, operation: np.ufunc = np.add, dtype: type | None = None
    ) -> np.ndarray:
        """Reduce each row with `operation`, returning 0 for empty rows."""
        non_empty = self.lengths > 0
        reduced = operation.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        result = np.zeros(len(self), reduced.dtype)
        result[non_empty] = reduced
        return result

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def changes(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        changed = np.ones(len(self.values) + 1, bool)
        np.not_equal(self.values[1:], self.values[:-1], out=changed[1:-1])
        changed[self.offsets] = True
        return changed[:-1]

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values in each row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in np.split(sorted_rows.values, self.offsets[1:-1]):
            row.sort()
        return sorted_rows.where(sorted_rows.changes())

    def to_binaries(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert rows of numbers to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


@dataclass(frozen=True)
class Spans:
    """Ranges `[start, end)` into the values of a `Ragged`. Row i's spans are at `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_runs(cls, mask: np.ndarray, offsets: np.ndarray) -> "Spans":
        """Find the maximal runs of true values in `mask`, splitting at row boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
        continues_run[offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return cls(
            starts,
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
            np.searchsorted(starts, offsets),
        )

    def hashes(self, data: np.ndarray, seed: int = 0) -> Ragged:
        """Compute a 64-bit hash of each span's bytes, grouped by row."""
        return Ragged(hash_slices(data, self.starts, self.ends, seed), self.offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to cumulative offsets starting at 0."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]`, reading eight bytes at a time."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(0, chunk_counts) << 3
    chunks = sliding_uint64(data)[np.repeat(starts, chunk_counts) + chunk_offsets]
    chunks &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths, chunk_counts) - chunk_offsets, 8)
    ]
    chunks += (chunk_offsets + (1 + (seed << 40))).view(np.uint64) * _GOLDEN_RATIO
    return (
        Ragged(mix64(chunks), lengths_to_offsets(chunk_counts)).reduce()
        + lengths.astype(np.uint64) * _GOLDEN_RATIO
    )


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters A-Z in a byte array."""
    return data + (data - ord("A") < 26).view(np.uint8) * (ord("a") - ord("A"))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | (data - ord("\t") < 5)


def code_points(text: Ragged) -> Ragged:
    """Decode rows of UTF-8 bytes into rows of Unicode code points."""
    decoded = np.frombuffer(
        text.values.tobytes().decode().encode("utf-32-le"), np.int32
    )
    continuation_indices = np.flatnonzero(text.values & 0xC0 == 0x80)
    return Ragged(
        decoded, text.offsets - np.searchsorted(continuation_indices, text.offsets)
    )


def iter_batch_slices(
    texts: pa.Array, max_bytes: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices of `texts` to bound task memory. A text larger than `max_bytes` gets its own slice."""
    offsets = Ragged.of_texts(texts).offsets
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        end = min(end, start + max_rows) if max_rows else end
        yield slice(start, end)
        start = end
