"""Encode text to BPE token ids with a tokenization automaton, and decode ids back to text."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from scrapledger.llm.arrays import (
    SLICE_BYTES,
    to_python_list,
    sizes_to_offsets,
    chunk_by_size,
    flatten_bytes,
)
from scrapledger.llm.automaton import Automaton, compile_merges
from scrapledger.llm.frames import to_utf8_bytes, with_derived_text_columns
from scrapledger.llm.vocabulary import (
    SPLIT_TEST_TEXT,
    WordCache,
    load_tokenizer,
    read_vocabulary,
    pretokenize_texts,
)

# Tokenizer options that make the token ids depend on more than the merge rules.
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "byte_fallback",
    "continuing_subword_prefix",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")
_ID_BYTES = 4


def encode_texts(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add an ``ids`` column of token ids matching the ``tokenizers`` library on the full text.

    No BOS or EOS token is added, and special tokens inside the text are mapped to their ids. Null
    or empty text yields an empty array. Runtime is linear in text length, even for very long texts
    or words. Rows are encoded independently, including duplicates, with no shuffle.

    The merges are compiled once and broadcast; table size depends only on the vocabulary.
    """
    config = json.loads(read_vocabulary(tokenizer_path))
    _validate_bpe_config(config)
    model = config["model"]
    vocabulary = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    symbols = {
        token: token_id
        for token, token_id in vocabulary.items()
        if len(token.removesuffix(suffix)) == 1
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
    automaton = compile_merges(list(symbols.values()), merges)

    base_config = {**config, "model": {**model, "vocab": symbols, "merges": []}}
    encoder_bc = docs.sparkSession.sparkContext.broadcast(
        (base_config, tuple(automaton))
    )
    return with_derived_text_columns(
        docs,
        "ids array<int>",
        lambda: _Encoder(*encoder_bc.value),
        to_utf8_bytes(text_col),
    )


def decode_ids(df: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text of ``ids_col``, joining tokens as ``tokenizers`` does.

    Special tokens are kept. Null and unknown ids are skipped, a null or empty array yields an empty
    string, and invalid UTF-8 is replaced with U+FFFD. Rows are decoded independently.
    """
    token_bytes, separator = _build_decode_table(
        json.loads(read_vocabulary(tokenizer_path))
    )
    token_bytes_bc = df.sparkSession.sparkContext.broadcast(token_bytes)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pa.array(token_bytes_bc.value, pa.binary())
        for sequences in batches:
            sizes = pc.list_value_length(sequences).fill_null(0).to_numpy()
            for start, end in chunk_by_size(sizes, SLICE_BYTES // _ID_BYTES):
                yield _decode_sequences(
                    sequences[start:end].flatten(), sizes[start:end], table, separator
                )

    decoded_bytes = arrow_udf(decode_batches, "binary")(col(ids_col))
    return df.withColumn("decoded", make_valid_utf8(decoded_bytes.cast("string")))


class _Encoder:
    """Per-task encoder that runs the automaton once per distinct word."""

    def __init__(self, config: dict, tables: tuple):
        self._automaton = Automaton(*tables)
        # Normalize and pre-tokenize with the library so letters and digits match its Unicode tables.
        tokenizer = load_tokenizer(json.dumps({**config, "added_tokens": []}).encode())
        self._normalize = (
            tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

        self._symbols = config["model"]["vocab"]
        self._suffix = config["model"].get("end_of_word_suffix") or ""
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._memo = WordCache(lambda texts: list(map(self._encode, texts)))

        test_text = " ".join([SPLIT_TEST_TEXT, *self._added, SPLIT_TEST_TEXT])
        words = [
            word.as_py().decode()
            for word in pretokenize_texts(pa.array([test_text]))[0]
        ]
        self._by_word = b"".join(map(self._encode, words)) == self._encode(test_text)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        if self._by_word:
            words, offsets = pretokenize_texts(texts)
        else:
            words = texts.dictionary_encode()
            offsets = np.arange(len(texts) + 1)
        encoded_words = pa.array(
            self._memo(to_python_list(words.dictionary)), pa.large_binary()
        )
        data, byte_offsets = flatten_bytes(encoded_words.take(words.indices))
        return [
            pa.ListArray.from_arrays(
                byte_offsets[offsets] // _ID_BYTES, data.view(np.int32)
            )
        ]

    def _encode(self, text: str) -> bytes:
        ids = []
        for part in self._special.split(text):
            if part in self._added:
                ids.append(self._added[part])
            elif part:
                for word, _ in self._split(self._normalize(part)):
                    symbols = map(
                        self._symbols.get, [*word[:-1], word[-1] + self._suffix]
                    )
                    ids += self._automaton.encode(
                        [symbol for symbol in symbols if symbol is not None]
                    )
        return array("i", ids).tobytes()


def _decode_sequences(
    ids: pa.Array, sizes: np.ndarray, table: pa.Array, separator: bytes
) -> pa.Array:
    """Decode flattened token ids into one byte string per sequence."""
    token_ids = ids.fill_null(-1).to_numpy()
    tokens = table.take(
        pa.array(token_ids, mask=(token_ids < 0) | (token_ids >= len(table)))
    )
    offsets = sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
        sizes_to_offsets(sizes)
    ]
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens.drop_null()), separator
    )


def _build_decode_table(config: dict) -> tuple[list[bytes | None], bytes]:
    """Return each token's decoded bytes, indexed by id, and the separator between tokens."""
    tokens = {token_id: token for token, token_id in config["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
    if not config["decoder"]:
        token_bytes = {token_id: token.encode() for token_id, token in tokens.items()}
        separator = b" "
    elif config["decoder"]["type"] == "ByteLevel":
        char_to_byte = _build_unicode_to_byte_map()
        separator = b""
        token_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= {*token}
                else token.encode()
            )
            for token_id, token in tokens.items()
        }
    else:
        raise ValueError(f"the decoder {config['decoder']['type']} is not supported")
    return list(map(token_bytes.get, range(max(token_bytes) + 1))), separator


def _build_unicode_to_byte_map() -> dict[str, int]:
    """Map byte-level BPE characters back to bytes.

    Printable non-space bytes represent themselves; the rest use code points from U+0100 upward.
    """
    extra_code_points = count(0x100)
    is_visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return {
        chr(byte if is_visible[byte] else next(extra_code_points)): byte
        for byte in range(256)
    }


def _validate_bpe_config(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        model.get("type", "BPE") != "BPE"
        or not config["pre_tokenizer"]
        or any(model.get(name) for name in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token.get(name)
            for token in added_tokens
            for name in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
        )
        or (
            config["normalizer"]
            and any(token.get("normalized") for token in added_tokens)
        )
    ):
        raise ValueError(
            "only a plain BPE vocabulary over pre-split words can be compiled"
        )
