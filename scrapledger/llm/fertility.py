"""Text quality filters based on fertility and related metrics from public tokenizers.

Tokenizer vocabularies are trained on prose. Symbol-heavy text, mojibake and data dumps split into
many short tokens or trigger byte fallback, while menus and repetitive text have low token entropy.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, when
from sentencepiece import SentencePieceProcessor
from tokenizers.pre_tokenizers import ByteLevel

from scrapledger.llm.arrays import (
    to_python_list,
    binary_array,
    changes,
    flatten_bytes,
    offsets_to_segment_ids,
    segment_sums,
)
from scrapledger.llm.frames import to_utf8_bytes, with_derived_text_columns
from scrapledger.llm.text_measures import (
    BASE_METRICS_SCHEMA,
    compute_base_metrics,
    detect_dominant_scripts,
)
from scrapledger.llm.token_counts import count_merges
from scrapledger.llm.vocabulary import WordCache, broadcast_vocabulary
from scrapledger.llm.words import WordBatch

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Tokens tolerated beyond a threshold, so that a single address or key does not get a text rejected.
TOKEN_ALLOWANCE = 40

# Pre-tokenization regex used by GPT-2 and similar vocabularies.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken is quadratic in word length, so longer words use a heap-based merge instead.
_LONG_WORD_CHARS = 1024
_METRICS_SCHEMA = (
    f"{BASE_METRICS_SCHEMA}, script string, n_tokens bigint, n_pieces bigint, "
    "chars_per_token double, byte_fallback_share double, token_entropy double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Acceptable range of each quality metric for prose in a given script."""

    script: str
    min_chars_per_token: float
    max_byte_fallback_share: float
    min_token_entropy: float
    max_chars_per_token: float = 8.0

    def fault(self) -> Column:
        """Return the name of the first out-of-range metric, or null if all pass."""
        n_chars = col("word_chars")
        n_pieces = col("n_pieces")
        excess_tokens = col("n_tokens") - n_chars / self.min_chars_per_token
        missing_tokens = n_chars / self.max_chars_per_token - col("n_tokens")
        excess_bytes = n_pieces * (
            col("byte_fallback_share") - self.max_byte_fallback_share
        )
        return (
            when(
                greatest(excess_tokens, missing_tokens) > TOKEN_ALLOWANCE,
                "chars_per_token",
            )
            .when(excess_bytes > TOKEN_ALLOWANCE, "byte_fallback_share")
            .when(self._lacks_entropy(n_pieces), "token_entropy")
        )

    def _lacks_entropy(self, n_pieces: Column) -> Column:
        # Relax the threshold for short texts, where the allowance is a large share of the tokens
        # and can lower the entropy proportionally.
        length_factor = n_pieces / (n_pieces + TOKEN_ALLOWANCE)
        return col("token_entropy") < self.min_token_entropy * length_factor


# Vocabularies trained mostly on English split other scripts into single characters or bytes.
SCRIPT_THRESHOLDS = {
    thresholds.script: thresholds
    for thresholds in (
        QualityThresholds("latin", 1.75, 0.2, 5.0),
        QualityThresholds("cyrillic", 1.2, 0.2, 4.5),
        QualityThresholds("greek", 0.9, 0.5, 3.0),
        QualityThresholds("hebrew", 0.8, 0.5, 3.0),
        QualityThresholds("arabic", 0.8, 0.6, 3.0),
        QualityThresholds("cjk", 0.5, 0.9, 3.5),
        QualityThresholds("hangul", 0.5, 0.9, 3.0),
        QualityThresholds("other", 0.3, 1.0, 1.5),
    )
}
LANGUAGE_THRESHOLDS = {
    "en": QualityThresholds("latin", 1.9, 0.1, 5.0),
    "de": QualityThresholds("latin", 1.9, 0.1, 5.0),
    "es": QualityThresholds("latin", 1.85, 0.1, 5.0),
    "fr": QualityThresholds("latin", 1.85, 0.1, 5.0),
    "vi": QualityThresholds("latin", 1.2, 0.6, 3.0),
}


def assess_quality(
    docs: DataFrame,
    ranks_path: str,
    sentencepiece_path: str,
    language_thresholds: Mapping[str, QualityThresholds] = LANGUAGE_THRESHOLDS,
    script_thresholds: Mapping[str, QualityThresholds] = SCRIPT_THRESHOLDS,
) -> DataFrame:
    """Add quality metrics for the full ``text``, plus ``base_failed``, ``rejected_for`` and ``kept``.

    ``ranks_path`` is a byte-level BPE vocabulary in tiktoken format, used for ``chars_per_token``.
    ``sentencepiece_path`` is a SentencePiece model with byte fallback, used for
    ``byte_fallback_share`` and ``token_entropy``. The entropy is second-order Renyi entropy in bits,
    which unlike Shannon entropy can be estimated comparably for short and long texts. Whitespace is
    excluded from the metrics.

    A text fails the base rules if it is too short or too repetitive. Otherwise it is checked against
    the thresholds for its ``lang`` if written in that language's script. If the script differs, or
    the language is null or unlisted, the thresholds for its script apply. Null or empty text has
    zero counts and null ratios, and fails. Counts are exact for texts and words of any length. Rows
    are evaluated independently, including duplicates, with no shuffle.
    """
    ranks_bc, sentencepiece_bc = (
        broadcast_vocabulary(docs.sparkSession, p)
        for p in (ranks_path, sentencepiece_path)
    )
    metrics_df = with_derived_text_columns(
        docs,
        _METRICS_SCHEMA,
        lambda: _QualityMetricsCalculator(ranks_bc.value, sentencepiece_bc.value),
        to_utf8_bytes("text"),
    )
    n_words = col("n_words")
    script = col("script")
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | too_repetitive
    reject_reason = when(base_failed, "base_rules")
    for language, thresholds in language_thresholds.items():
        reject_reason = reject_reason.when(
            (col("lang") == language) & (script == thresholds.script),
            thresholds.fault(),
        )
    for script_name, thresholds in script_thresholds.items():
        reject_reason = reject_reason.when(script == script_name, thresholds.fault())
    flagged_df = metrics_df.withColumns(
        {"base_failed": base_failed, "rejected_for": reject_reason}
    )
    return flagged_df.withColumn("kept", col("rejected_for").isNull())


def _bytes_to_chars(data: bytes) -> str:
    """Decode as Latin-1 so that each byte maps to exactly one character."""
    return data.decode("latin-1")


class _QualityMetricsCalculator:
    """Per-task metrics calculator that tokenizes each distinct word once."""

    def __init__(self, ranks: bytes, sentencepiece_model: bytes):
        lines = map(bytes.split, ranks.splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._bpe = tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        self._pieces = SentencePieceProcessor(model_proto=sentencepiece_model)
        self._is_byte = np.array(self._pieces.is_byte(list(range(len(self._pieces)))))
        self._memo = WordCache(self._encode)

    def __call__(self, texts: pa.Array) -> list:
        words = WordBatch.of(texts)
        base_metrics = compute_base_metrics(texts, words)
        encoded_words = pa.array(self._memo(words.distinct), pa.large_binary())
        data, byte_offsets = flatten_bytes(encoded_words.take(words.codes))
        values = data.view(np.int32)
        word_offsets = byte_offsets // 4
        n_tokens = segment_sums(values[word_offsets[:-1]], words.bounds)
        piece_ids = np.delete(values, word_offsets[:-1])
        offsets = word_offsets[words.bounds] - words.bounds
        n_pieces = np.diff(offsets)
        n_fallback_bytes = segment_sums(self._is_byte[piece_ids], offsets)
        ratios = (
            base_metrics["word_chars"] / np.maximum(n_tokens, 1),
            n_fallback_bytes / np.maximum(n_pieces, 1),
            self._entropy(piece_ids, offsets),
        )
        ratios = [pa.array(ratio, mask=n_tokens == 0) for ratio in ratios]
        return [
            *base_metrics.values(),
            detect_dominant_scripts(texts),
            n_tokens,
            n_pieces,
            *ratios,
        ]

    def _encode(self, words: list[str]) -> list[bytes]:
        """Pack each word's BPE token count, followed by its SentencePiece ids, as int32 bytes."""
        piece_ids = self._pieces.encode(words, num_threads=1)
        records = [[self._count(word), *ids] for word, ids in zip(words, piece_ids)]
        list_array = pa.array(records, pa.large_list(pa.int32()))
        return to_python_list(
            binary_array(list_array.values.to_numpy(), list_array.offsets.to_numpy())
        )

    def _count(self, word: str) -> int:
        word = f" {word}"
        if len(word) <= _LONG_WORD_CHARS:
            return len(self._bpe.encode_ordinary(word))
        spans = (
            span for _, span in ByteLevel(add_prefix_space=False).pre_tokenize_str(word)
        )
        parts = (word[start:end].encode() for start, end in spans)
        return sum(
            (
                1
                if part in self._ranks
                else len(part) - count_merges(_bytes_to_chars(part), self._pair_ranks)
            )
            for part in parts
        )

    @cached_property
    def _pair_ranks(self) -> dict[tuple[str, str], int]:
        """Merge rank of each token pair, which in tiktoken format is the rank of its concatenation."""
        return {
            (
                _bytes_to_chars(token[:split_idx]),
                _bytes_to_chars(token[split_idx:]),
            ): rank
            for token, rank in self._ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in self._ranks and token[split_idx:] in self._ranks
        }

    def _entropy(self, piece_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's collision entropy: -log2 of the probability that two pieces match."""
        vocab_size = len(self._is_byte)
        keys = np.sort(offsets_to_segment_ids(offsets) * vocab_size + piece_ids)
        starts = np.flatnonzero(changes(keys))
        counts = np.diff(starts, append=len(keys))
        n_pieces = np.diff(offsets)
        equal_pairs = np.bincount(
            keys[starts] // vocab_size, counts * (counts - 1), len(n_pieces)
        )
        return np.log2((n_pieces * (n_pieces - 1) + 1) / (equal_pairs + 1))
