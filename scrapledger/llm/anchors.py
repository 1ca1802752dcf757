"""Minimizers: one anchor hash per run of windows. Identical windows always get the same anchor."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from scrapledger.llm.arrays import (
    sizes_to_offsets,
    changes,
    flatten_bytes,
    offsets_to_segment_ids,
    concat_ranges,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_CHUNK = 128 * 1024
_FILTER_BITS = 18


def find_segments(
    texts: pa.Array, window: int, anchor_length: int
) -> Iterator[list[np.ndarray]]:
    """Group the sliding windows of each text into segments: runs of windows sharing an anchor.

    A window's anchor is the minimum hash of its ``anchor_length``-byte substrings. For each chunk,
    yields every segment's text index, start and size in bytes, anchor, and whether the anchor may
    occur twice within the segment. A segment contains at most ``window`` windows.
    """
    data, offsets = flatten_bytes(texts)
    rolling_hash = _RollingHash(min(len(data), _WINDOWS_PER_CHUNK + window))
    for chunk_start in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
        hashes = rolling_hash(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1],
            anchor_length,
        )
        anchors = _sliding_minimum(hashes, window - anchor_length + 1)

        # Also split at each text boundary, and at the first window that crosses the boundary.
        is_start = changes(anchors)
        for boundaries in (offsets - chunk_start, offsets - chunk_start - window + 1):
            is_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
        starts = np.flatnonzero(is_start)
        n_parts = -(-np.diff(starts, append=len(anchors)) // window)
        starts = starts[
            offsets_to_segment_ids(sizes_to_offsets(n_parts))
        ] + window * concat_ranges(0, n_parts)
        sizes = np.diff(starts, append=len(anchors)) + window - 1

        text_idx = np.searchsorted(offsets, chunk_start + starts, "right") - 1
        in_bounds = chunk_start + starts + sizes <= offsets[text_idx + 1]
        text_idx = text_idx[in_bounds]
        starts = starts[in_bounds]
        sizes = sizes[in_bounds]
        may_repeat = _has_duplicate_within(hashes, anchors[starts], window)
        yield [
            text_idx,
            chunk_start + starts - offsets[text_idx],
            sizes,
            anchors[starts].view(np.int64),
            may_repeat,
        ]


class _RollingHash:
    """Polynomial hash modulo 2**64 of every fixed-length substring, using a single prefix sum."""

    def __init__(self, max_bytes: int):
        self._powers = np.cumprod(np.full(max_bytes, _HASH_BASE, np.uint64))
        self._inverses = (
            np.cumprod(np.full(max_bytes, pow(_HASH_BASE, -1, 2**64), np.uint64))
            * _HASH_BASE
        )

    def __call__(self, data: np.ndarray, length: int) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._powers[: len(data)] * data, out=prefix_sums[1:])
        hashes = prefix_sums[length:] - prefix_sums[:-length]
        hashes *= self._inverses[: len(hashes)]
        return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _has_duplicate_within(
    hashes: np.ndarray, anchors: np.ndarray, distance: int
) -> np.ndarray:
    """Return a mask of the anchors that occur twice in ``hashes`` less than ``distance`` apart."""
    mask = 2**_FILTER_BITS - 1
    may_be_anchor = np.zeros(mask + 1, bool)
    may_be_anchor[anchors.view(np.int64) & mask] = True
    positions = np.flatnonzero(may_be_anchor[hashes.view(np.int64) & mask])
    positions = positions[np.argsort(hashes[positions], kind="stable")]
    is_duplicate = ~changes(hashes[positions]) & (
        np.diff(positions, prepend=0) < distance
    )
    return np.isin(anchors, hashes[positions[is_duplicate]])
