"""Public tokenizer vocabularies, with encoding cached so each distinct word is tokenized once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from itertools import compress
from operator import not_
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from scrapledger.llm.arrays import (
    to_python_list,
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
)
from scrapledger.llm.words import is_space

MAX_VOCABULARY_BYTES = 64 * 1024 * 1024
MAX_CACHE_BYTES = 96 * 1024 * 1024
_CACHE_ENTRY_BYTES = 140
_WORDS_PER_CALL = 64

# Lookup table for the second-to-last UTF-8 byte of each non-ASCII whitespace character.
_IS_UNICODE_SPACE_END = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])

# Latin-1 letters normalize the same way regardless of the surrounding characters.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")

# Covers the whitespace and punctuation contexts where common pre-tokenizer patterns differ.
SPLIT_TEST_TEXT = "It's one of the  two.\n\nNew York,\r\n 12 345 ;\n\tx   é Σ 'll  "


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, raising ``ValueError`` if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return Path(path).read_bytes()


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a vocabulary file so that executors do not need a local copy."""
    return spark.sparkContext.broadcast(read_vocabulary(path))


def load_tokenizer(tokenizer_json: bytes) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordCache:
    """Memoizes a function per word, clearing the cache once it exceeds ``max_bytes``."""

    def __init__(
        self, compute: Callable[[list[str]], Sequence], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known, self._bytes = {}, 0

    def __call__(self, words: list[bytes]) -> list:
        if self._bytes > self._max_bytes:
            self._known, self._bytes = {}, 0
        results = list(map(self._known.get, words))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        new_words = [words[index].decode(errors="replace") for index in miss_indices]
        for index, result in zip(
            miss_indices, self._compute(new_words) if new_words else [], strict=True
        ):
            results[index] = self._known[words[index]] = result
        self._bytes += _CACHE_ENTRY_BYTES * len(new_words) + 4 * sum(
            map(len, new_words)
        )
        return results


def pretokenize_texts(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words with their leading whitespace; return the words and per-text offsets.

    A comma or period after a letter starts a new word. The split is lossless: concatenating a
    text's words reproduces the text.
    """
    data, text_offsets = flatten_bytes(texts)
    space_mask = is_space(data)
    is_word_start = np.zeros(len(data), bool)
    is_word_start[1:] = space_mask[1:] & ~space_mask[:-1]
    multibyte_indices = np.flatnonzero(is_word_start[2:] & (data[1:-1] >= 0x80))
    is_word_start[
        multibyte_indices[_IS_UNICODE_SPACE_END[data[multibyte_indices]]] + 2
    ] = False
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_word_start[1:] |= is_letter[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_word_start[text_offsets[text_offsets < len(data)]] = True
    word_starts = np.flatnonzero(is_word_start)
    words = binary_array(data, np.append(word_starts, len(data))).dictionary_encode()
    return words, np.searchsorted(word_starts, text_offsets)


class Encoder:
    """Encodes texts as token IDs using a ``tokenizers`` file, appending ``end_id`` to each text.

    Most tokenizers never merge a word with the following space or punctuation, so each distinct
    word is encoded only once. For tokenizers that do, this falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: bytes, end_id: int, dtype: str = "<u4"):
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._end_id = end_id
        self._dtype = dtype
        self._memo = WordCache(self._encode_each)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        has_added_word = any(token.content.strip().isalpha() for token in added_tokens)
        self._symbols = None if has_added_word else self._symbols_of_letters()
        test_text = " ".join(
            [
                SPLIT_TEST_TEXT,
                *(token.content for token in added_tokens),
                SPLIT_TEST_TEXT,
            ]
        )
        words = [
            word.as_py().decode()
            for word in pretokenize_texts(pa.array([test_text]))[0]
        ]
        self._by_word = (
            b"".join(self._encode_each(words)) == self._encode_fully([test_text])[0]
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the per-text offsets."""
        if self._by_word:
            words, word_offsets = pretokenize_texts(texts)
        else:
            words = binary_array(*flatten_bytes(texts)).dictionary_encode()
            word_offsets = np.arange(len(texts) + 1)
        encoded_words = pa.array(
            self._memo(to_python_list(words.dictionary)), pa.large_binary()
        )
        data, byte_offsets = flatten_bytes(encoded_words.take(words.indices))
        ids = data.view(self._dtype)
        offsets = byte_offsets[word_offsets] // ids.itemsize
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_each(self, words: list[str]) -> list[bytes]:
        """Encode each word, passing plain words directly to the model.

        This fast path skips offset tracking, which dominates the cost of a full encoding.
        """
        if self._symbols is None:
            return self._encode_fully(words)
        plain_mask = list(map(bool, map(_PLAIN_WORD.fullmatch, words)))
        plain_ids = iter(self._merge(list(compress(words, plain_mask)), self._symbols))
        other_ids = iter(
            self._encode_fully(list(compress(words, map(not_, plain_mask))))
        )
        return [next(plain_ids if is_plain else other_ids) for is_plain in plain_mask]

    def _symbols_of_letters(self) -> dict[int, str] | None:
        """Build a translation table from letters and the leading space to model input symbols.

        Return None if the mapping depends on context.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def to_symbols(text: str) -> str:
            if normalizer is not None:
                text = normalizer.normalize_str(text)
            if pre_tokenizer is not None:
                text = "".join(
                    piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)
                )
            return text

        table = {ord(letter): to_symbols(letter) for letter in _LETTERS}
        table[ord(" ")] = to_symbols(" a").removesuffix(to_symbols("a"))
        test_words = [_LETTERS, f" {_LETTERS[::-1]}", " YouTube", "the"]
        return (
            table
            if self._merge(test_words, table) == self._encode_fully(test_words)
            else None
        )

    def _merge(self, words: list[str], symbol_table: dict[int, str]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words:
            ids += [token.id for token in tokenize(word.translate(symbol_table))]
            offsets.append(len(ids))
        return to_python_list(binary_array(np.array(ids, self._dtype), offsets))

    def _encode_fully(self, words: list[str]) -> list[bytes]:
        ids, word_indices = [], [np.empty(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            word_indices.append(np.array(encoding.word_ids, np.int64) + start)
        counts = np.bincount(np.concatenate(word_indices), minlength=len(words))
        return to_python_list(
            binary_array(np.array(ids, self._dtype), sizes_to_offsets(counts))
        )
