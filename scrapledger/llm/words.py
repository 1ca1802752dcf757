"""Vectorized word splitting and shingling. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from scrapledger.llm.arrays import (
    to_python_list,
    binary_array,
    sizes_to_offsets,
    changes,
    flatten_bytes,
    offsets_to_segment_ids,
    concat_ranges,
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def split_on_delimiters(
    texts: pa.Array,
    is_delimiter: Callable[[np.ndarray], np.ndarray],
    lower_case: bool = False,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on bytes matching ``is_delimiter``; return the words and per-text offsets."""
    data, text_offsets = flatten_bytes(texts)
    if lower_case:
        data = data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(0x20)
    delimiter_mask = is_delimiter(data)
    is_run_start = changes(delimiter_mask)
    is_run_start[text_offsets[text_offsets < len(data)]] = True
    run_starts = np.flatnonzero(is_run_start)
    is_word = ~delimiter_mask[run_starts]
    runs = binary_array(data, np.append(run_starts, len(data)))
    words = runs.filter(is_word).dictionary_encode()
    return words, sizes_to_offsets(is_word)[np.searchsorted(run_starts, text_offsets)]


@dataclass(frozen=True)
class WordBatch:
    """The dictionary-encoded words of a batch of texts.

    ``codes`` holds each word's index in ``distinct``, and ``bounds`` holds the per-text offsets.
    """

    distinct: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower_case: bool = False) -> WordBatch:
        """Split texts on whitespace, optionally lowercasing ASCII letters first."""
        words, offsets = split_on_delimiters(texts, is_space, lower_case)
        return cls(to_python_list(words.dictionary), words.indices.to_numpy(), offsets)

    def window_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash per sliding window of ``width`` words, and the per-text offsets.

        A text with fewer than ``width`` words yields one window; a text with no words yields none.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.distinct), np.uint64
        )
        counts, padding = np.diff(self.bounds), width - 1
        padded = np.zeros(len(self.codes) + padding * (len(counts) + 1), np.uint64)
        padded[
            np.arange(len(self.codes)) + padding * offsets_to_segment_ids(self.bounds)
        ] = word_hashes[self.codes]
        hashes = padded[: len(padded) - padding].copy()
        for shift in range(1, width):
            hashes = mix_hash64(hashes) + padded[shift : shift + len(hashes)]
        n_windows = np.maximum(counts - padding, counts > 0)
        starts = self.bounds[:-1] + padding * np.arange(len(counts))
        return hashes[concat_ranges(starts, n_windows)], sizes_to_offsets(n_windows)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Diffuse the bits of 64-bit integers with a bijective multiply-xorshift mix."""
    values = values * _ODD_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's lowercased ``width``-word shingles."""
    hashes, offsets = WordBatch.of(texts, lower_case=True).window_hashes(width)
    sorted_hashes = (
        np.sort(hashes[start:end]) for start, end in pairwise(offsets.tolist())
    )
    return [shingles[changes(shingles)] for shingles in sorted_hashes]
