"""Suffix array construction for a byte block using two-stage sorting (Itoh and Tanaka, 1999)."""

from __future__ import annotations

import numpy as np

from scrapledger.llm.arrays import sizes_to_offsets, changes, concat_ranges

# Each symbol takes 9 bits (a byte plus its suffix type), so 7 symbols fit in one int64 sort key.
_KEY_SYMBOLS = 7


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order, with prefixes first.

    Only S-type suffixes (those smaller than the next suffix, about half) are sorted directly.
    The order of the L-type suffixes is induced from them.
    """
    if not len(data):
        return np.empty(0, np.int64)
    return _induce_l_type_suffixes(
        data, _sort_s_type_suffixes(data, _classify_s_type(data))
    )


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    If two adjacent suffixes are preceded by the same byte, their LCP is one less than that of the
    suffixes starting at that byte. Only the remaining (irreducible) pairs are compared directly
    (Karkkainen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    prev_bytes = data[suffix_array - 1].astype(np.int16)
    prev_bytes[suffix_array == 0] = -1
    irreducible = np.flatnonzero(prev_bytes[1:] != prev_bytes[:-1])
    prev_starts = suffix_array[irreducible]
    starts = suffix_array[irreducible + 1]
    match_ends = np.arange(size)
    match_ends[starts] = starts + _match_lengths(data, prev_starts, starts)
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def _classify_s_type(data: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. The byte after a run of equal bytes determines its type."""
    run_starts = np.flatnonzero(changes(data))
    values = data[run_starts]
    return np.repeat(
        np.append(values[:-1] < values[1:], False),
        np.diff(run_starts, append=len(data)),
    )


def _sort_s_type_suffixes(data: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Stage 1: sort by the substring up to the next S-type suffix, then apply prefix doubling."""
    starts = np.flatnonzero(is_s_type)
    symbols = np.zeros(len(data) + _KEY_SYMBOLS, np.uint16)
    symbols[: len(data)] = data.astype(np.uint16) << 1 | is_s_type
    keys = np.zeros(len(starts), np.int64)
    for offset in range(_KEY_SYMBOLS):
        keys <<= 9
        keys |= symbols[offset:][starts]
    ranking = _Ranking(len(starts))
    ranking.refine(keys)

    # Compare in full the few substrings longer than a sort key, and the one that ends the block.
    ends = np.append(starts[1:] + 1, len(data))[: len(starts)]
    is_long = (ends - starts > _KEY_SYMBOLS) | (ends == len(data))
    substrings = [
        symbols[start:end].astype(">u2").tobytes()
        for start, end in zip(starts[is_long].tolist(), ends[is_long].tolist())
    ]
    substring_ranks = np.zeros(len(starts), np.int64)
    substring_ranks[is_long] = np.unique(
        np.array(substrings, object), return_inverse=True
    )[1]
    ranking.break_ties(substring_ranks[ranking.tied])

    prefix_length = 1
    while len(ranking.tied):
        ranking.break_ties(ranking.ranks[ranking.tied + prefix_length])
        prefix_length *= 2
    sorted_starts = np.empty_like(starts)
    sorted_starts[ranking.ranks] = starts
    return sorted_starts


class _Ranking:
    """Incrementally refined ranking of items.

    An item's rank is the number of items known to be smaller. ``tied`` holds the indices of the
    items that still share a rank.
    """

    def __init__(self, size: int):
        self.ranks = np.zeros(size, np.int64)
        self.tied = self._places = np.arange(size)

    def refine(self, keys: np.ndarray) -> None:
        """Re-rank the tied items by ``keys``, which must be consistent with the current ranks."""
        order = np.argsort(keys)
        items = self.tied[order]
        is_first = changes(keys[order])
        self.ranks[items] = np.maximum.accumulate(self._places * is_first)
        still_tied = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
        self.tied, self._places = items[still_tied], self._places[still_tied]

    def break_ties(self, values: np.ndarray) -> None:
        """Sort each tied group by ``values``, which must be less than the total number of items."""
        self.refine(self.ranks[self.tied] * len(self.ranks) + values)


def _induce_l_type_suffixes(data: np.ndarray, s_suffixes: np.ndarray) -> np.ndarray:
    """Stage 2: scan the first-byte buckets, inducing each L-type suffix from its successor.

    L-type suffixes come first in each bucket. Those at the end of a run of the bucket's byte are
    induced in sorted order from earlier buckets. The rest follow in the same order, grouped by
    their distance from the end of the run.
    """
    bucket_offsets = sizes_to_offsets(np.bincount(data, minlength=256))
    s_offsets = sizes_to_offsets(np.bincount(data[s_suffixes], minlength=256))
    run_starts = np.maximum.accumulate(np.arange(len(data)) * changes(data))
    follows_greater_byte = np.append(False, data[:-1] > data[1:])
    suffix_array = np.empty(len(data), np.int64)
    next_free = bucket_offsets[:-1].copy()

    def append_to_buckets(suffixes: np.ndarray) -> None:
        first_bytes = data[suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[concat_ranges(next_free, counts)] = suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        next_free[:] += counts

    append_to_buckets(np.array([len(data) - 1]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)).tolist():
        run_ends = suffix_array[bucket_offsets[byte] : next_free[byte]]
        run_lengths = run_ends - run_starts[run_ends] + 1
        distances = concat_ranges(0, run_lengths)
        l_suffixes = (np.repeat(run_ends, run_lengths) - distances)[
            np.argsort(distances, kind="stable")
        ]
        bucket = np.append(
            l_suffixes, s_suffixes[s_offsets[byte] : s_offsets[byte + 1]]
        )
        suffix_array[bucket_offsets[byte] : bucket_offsets[byte + 1]] = bucket
        append_to_buckets(bucket[follows_greater_byte[bucket]] - 1)
    return suffix_array


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length for each pair of offsets, comparing 8 bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)).copy()
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    offset = 0
    while len(active):
        diff_bits = words[offset:][left[active]] ^ words[offset:][right[active]]
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lengths[active] += trailing_zeros >> 3
        offset += 8
        active = active[(diff_bits == 0) & (max_lengths[active] > offset)]
    return np.minimum(lengths, max_lengths)
