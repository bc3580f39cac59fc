"""Helpers for vectorized processing of Arrow batches as flat NumPy arrays, avoiding per-row loops."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Bytes of text a task processes at a time, small enough for the derived arrays to fit in the CPU caches.
_SLICE_BYTES = 1 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ragged_arange(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(size)`` for each size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def prefix_mask(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a flat mask that selects the first ``counts[i]`` of the ``sizes[i]`` values in each row."""
    return np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([counts, sizes - counts]).ravel(),
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans in each row. Spans must be sorted by row and start, and end below 2^32.

    Returns the index of the first span in each merged group, and the group's end offset.
    """
    row_bases = rows.astype(np.int64) << 32
    is_first = np.ones(len(rows), bool)
    is_first[1:] = (row_bases + starts)[1:] > np.maximum.accumulate(row_bases + ends)[
        :-1
    ]
    first_indices = np.flatnonzero(is_first)
    return first_indices, np.maximum.reduceat(ends, first_indices)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, column: pa.Array) -> RaggedArray:
        """Build from a list column, treating nulls as empty rows."""
        sizes = pc.list_value_length(column).fill_null(0).to_numpy()
        return cls(pc.list_flatten(column).to_numpy(), sizes_to_offsets(sizes))

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: np.dtype | str = "u1") -> RaggedArray:
        """Build from a string or binary column, viewing its bytes as ``dtype`` and treating nulls as empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once per value in its row, aligning it with ``values``."""
        return np.repeat(per_row, self.sizes, axis=0)

    def row_of(self, indices: np.ndarray) -> np.ndarray:
        return self.offsets.searchsorted(indices, "right") - 1

    def places_of(self, rows: np.ndarray) -> RaggedArray:
        """Return the indices into ``values`` for each of the given rows."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        return RaggedArray(
            np.repeat(self.offsets[rows], sizes) + ragged_arange(sizes),
            sizes_to_offsets(sizes),
        )

    def reduce(self, per_value: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce an array aligned with ``values`` by row, summing by default. Empty rows yield 0."""
        non_empty = self.sizes > 0
        reduced = ufunc.reduceat(per_value, self.offsets[:-1][non_empty])
        result = np.zeros((len(self), *reduced.shape[1:]), reduced.dtype)
        result[non_empty] = reduced
        return result

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], indices.searchsorted(self.offsets))

    def counted(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = run_start_mask(values)
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        indices = np.flatnonzero(is_first)
        return RaggedArray(
            values[indices], indices.searchsorted(self.offsets)
        ), np.diff(indices, append=len(values))

    def distinct(self) -> RaggedArray:
        return self.counted()[0]

    def to_lists(self) -> pa.Array:
        """Convert to a list column. Spark has no unsigned types, so uint64 hashes are reinterpreted as int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(values)
        )

    def to_bytes(self) -> pa.Array:
        """Convert to a binary column containing the raw bytes of each row."""
        values = np.ascontiguousarray(self.values)
        offsets = pa.array(self.offsets * values.itemsize, pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(values.view(np.uint8))]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding their last row, is less than ``limit``."""
    starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def sliced(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = _SLICE_BYTES
) -> Batches:
    """Split batches into slices with about ``limit`` bytes in ``column`` to bound task memory usage."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch[row_slice]


def replace_column(
    batch: pa.RecordBatch, column: str, **new_columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Return the batch with ``column`` dropped and ``new_columns`` appended."""
    other_columns = {name: batch[name] for name in batch.schema.names if name != column}
    return pa.record_batch({**other_columns, **new_columns})
