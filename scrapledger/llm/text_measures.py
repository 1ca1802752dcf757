"""Vectorized character, word and line metrics for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from scrapledger.llm.arrays import (
    to_python_list,
    changes,
    flatten_bytes,
    offsets_to_segment_ids,
)
from scrapledger.llm.words import WordBatch, is_space, mix_hash64

BASE_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 5

# Non-ASCII code point ranges per script. "other" covers additional Asian and African scripts.
SCRIPT_RANGES = {
    "latin": [(0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF)],
    "cjk": [(0x3040, 0x30FF), (0x3400, 0x9FFF)],
    "hangul": [(0xAC00, 0xD7AF)],
    "other": [(0x530, 0x58F), (0x700, 0x1CFF)],
}


def compute_base_metrics(texts: pa.Array, words: WordBatch) -> dict[str, np.ndarray]:
    """Compute the ``BASE_METRICS_SCHEMA`` columns for non-null UTF-8 binary values.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a 5-gram that is repeated within the text, including its first occurrence.
    """
    data, offsets = flatten_bytes(texts)
    is_space_or_continuation = is_space(data) | (data & 0xC0 == 0x80)
    is_symbol = np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(offsets) - _count(is_space_or_continuation, offsets),
        "n_symbols": _count(is_symbol, offsets),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in to_python_list(texts)]
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def detect_dominant_scripts(texts: pa.Array) -> np.ndarray:
    """Return the most common script in each text, defaulting to Latin if it has no letters."""
    data, offsets = flatten_bytes(texts)
    char_starts = np.flatnonzero(data - np.uint8(0xC0) < 0x30)
    byte1, byte2, byte3 = (
        data.take(char_starts + i, mode="clip").astype(np.int32) for i in range(3)
    )
    two_bytes = (byte1 & 0x1F) << 6 | byte2 & 0x3F
    code_points = np.where(byte1 < 0xE0, two_bytes, two_bytes << 6 | byte3 & 0x3F)
    char_offsets = np.searchsorted(char_starts, offsets)
    counts = [
        sum(
            _count((low <= code_points) & (code_points <= high), char_offsets)
            for low, high in ranges
        )
        for ranges in SCRIPT_RANGES.values()
    ]
    counts[0] += np.diff(offsets) - _count(
        (data | 0x20) - np.uint8(ord("a")) >= 26, offsets
    )
    return np.array(list(SCRIPT_RANGES))[np.argmax(counts, axis=0)]


def _count(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    hashes, ngram_offsets = words.window_hashes(REPEAT_NGRAM_SIZE)
    text_ids = offsets_to_segment_ids(ngram_offsets)
    hashes = mix_hash64(hashes) + text_ids.view(np.uint64)
    order = np.argsort(hashes)
    is_first = changes(hashes[order])
    repeated_ngrams = order[~(is_first & np.roll(is_first, -1))]
    ngram_starts = (
        repeated_ngrams + (words.bounds - ngram_offsets)[text_ids[repeated_ngrams]]
    )
    is_covered = np.zeros(len(words.codes), bool)
    for i in range(REPEAT_NGRAM_SIZE):
        is_covered[ngram_starts + i] = True
    return _count(is_covered, words.bounds)
