"""Token counting for byte-level BPE vocabularies without materializing token IDs."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from scrapledger.llm.arrays import to_python_list, segment_sums
from scrapledger.llm.frames import to_utf8_bytes, with_derived_text_columns
from scrapledger.llm.vocabulary import (
    WordCache,
    broadcast_vocabulary,
    pretokenize_texts,
)

# With these tokenizer options, the token count would not equal initial symbols minus merges.
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of IDs the ``tokenizers`` library would emit for the full text.

    BOS and EOS tokens are not added, and a special token within a text counts as one token. Null
    and empty texts have zero tokens. Rows are counted independently, with no deduplication or
    shuffle. A word of n bytes takes O(n log n) time, so texts without whitespace are safe.
    """
    tokenizer_json = broadcast_vocabulary(docs_df.sparkSession, tokenizer_path)
    _validate_byte_level_bpe(json.loads(tokenizer_json.value))
    return with_derived_text_columns(
        docs_df,
        "n_tokens bigint",
        lambda: TokenCounter(tokenizer_json.value),
        to_utf8_bytes(text_col),
    )


def count_merges(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to a word, starting from one symbol per character.

    Symbols are stored in a doubly linked list, with adjacent pairs in a heap ordered by rank and
    position. Entries invalidated by a merge are deleted lazily: they are skipped when popped,
    because the pair now at their position has a different rank.
    """
    heap = [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(word)) if pair in ranks
    ]
    heapify(heap)
    # The trailing None sentinel also acts as the first symbol's predecessor, at index -1.
    symbols = [*word, None]
    next_indices = list(range(1, len(word) + 2))
    prev_indices = list(range(-1, len(word)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_pos = prev_indices[left]
        next_pos = next_indices[right]
        next_indices[left], prev_indices[next_pos] = next_pos, left
        n_merges += 1
        if (rank := ranks.get((symbols[prev_pos], merged))) is not None:
            heappush(heap, (rank, prev_pos))
        if (rank := ranks.get((merged, symbols[next_pos]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Per-task token counter that caches the count for each distinct word."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        self._ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(config["model"]["merges"])
        }
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        # Use the library's pre-tokenizer so that letters and digits follow its Unicode tables.
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._memo = WordCache(lambda words: list(map(self._count, words)))

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        words, offsets = pretokenize_texts(texts)
        counts = np.array(self._memo(to_python_list(words.dictionary)), np.int64)
        return [segment_sums(counts[words.indices.to_numpy()], offsets)]

    def _count(self, word: str) -> int:
        segments = self._special.split(word)
        n_tokens = len(segments) - 1
        for segment in segments:
            for symbols, _ in self._split(segment):
                n_tokens += len(symbols) - count_merges(symbols, self._ranks)
        return n_tokens


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        model.get("type", "BPE") != "BPE"
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token.get(option)
            for token in added_tokens
            for option in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
        )
        or any(
            re.search(r"\S\s|[A-Za-z][.,]", token["content"]) for token in added_tokens
        )
    ):
        raise ValueError(
            "tokens can be counted only for a plain byte-level BPE vocabulary"
        )
