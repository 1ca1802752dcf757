"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Texts are processed about this many bytes at a time, regardless of Spark's batch size.
SLICE_BYTES = 2 * 1024 * 1024


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's concatenated bytes and its ``len(values) + 1`` offsets."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items of the given sizes, followed by the total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive offsets."""
    return np.diff(sizes_to_offsets(values)[offsets])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of every position before the last offset."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Extract possibly overlapping ranges of ``data`` into a binary array."""
    return binary_array(data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges that total at most ``max_size`` or hold one oversized item."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def build_record_batch(schema: pa.Schema, columns: Sequence) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays, cast to ``schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def to_numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, int]]]]:
    """Rebatch input sorted by ``key_cols`` so that no group spans two batches.

    Yields each batch with the row ranges of its groups. For millions of small groups this is far
    cheaper than one Arrow transfer per group.
    """
    pending_group = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        group_starts = np.flatnonzero(
            changes(*to_numpy_columns(batch, *key_cols))
        ).tolist()
        pending_group = batch.slice(group_starts[-1])
        if group_starts[-1]:
            yield batch.slice(0, group_starts[-1]), list(pairwise(group_starts))
    if pending_group is not None:
        yield pending_group, [(0, pending_group.num_rows)]
