"""Test token counts and token files against full-text encoding with the tokenizers library."""

import json
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scrapledger.llm import queries
from scrapledger.llm.recipe import BYTE_BPE, WORD_BPE
from scrapledger.llm.token_counts import TokenCounter, count_merges, count_tokens
from scrapledger.llm.token_files import read_token_files, write_token_files
from scrapledger.llm.vocabulary import Encoder, WordCache, resolve_vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    to_binary_array,
    documents,
    ids_crc32,
    encode_with_reference_tokenizer,
    pack_ids,
    generate_text,
    read_texts,
    with_clashing_columns,
)

FRAGMENTS = [*" \n\t\r,.'asZ9é 　́Σ", "  ", "'ll", "the", "<|endoftext|>"]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)
TEXT_LIST_STRATEGY = st.lists(TEXT_STRATEGY, max_size=4)


def read_vocabulary_bytes(name):
    return Path(resolve_vocabulary_path(name)).read_bytes()


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_per_word_encoding_matches_full_text_encoding(name):
    encoder = Encoder(read_vocabulary_bytes(name), end_id=2)
    tokenizer = Tokenizer.from_buffer(read_vocabulary_bytes(name))

    @given(TEXT_LIST_STRATEGY)
    @settings(max_examples=300, deadline=None, database=None)
    def assert_ids_match(texts):
        ids, offsets = encoder(to_binary_array(texts))
        expected = [[*tokenizer.encode(text).ids, 2] for text in texts]
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:])][
            :-1
        ] == expected

    assert_ids_match()


def test_merge_based_token_count_matches_encoded_length():
    counter = TokenCounter(read_vocabulary_bytes(BYTE_BPE))
    tokenizer = Tokenizer.from_buffer(read_vocabulary_bytes(BYTE_BPE))

    @given(TEXT_LIST_STRATEGY)
    @settings(max_examples=300, deadline=None, database=None)
    def assert_counts_match(texts):
        assert counter(to_binary_array(texts))[0].tolist() == [
            len(tokenizer.encode(t)) for t in texts
        ]

    assert_counts_match()


def test_encoder_falls_back_to_full_text_when_word_splitting_is_unsafe():
    config = json.loads(read_vocabulary_bytes(BYTE_BPE))
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one, two\nthree."
    config = json.dumps(config).encode()
    ids, _ = Encoder(config, end_id=0)(to_binary_array([text]))
    assert ids.tolist() == [*Tokenizer.from_buffer(config).encode(text).ids, 0]


@pytest.mark.parametrize(
    ("word", "n_merges"), [("", 0), ("aaa", 1), ("aaaa", 3), ("abc", 2)]
)
def test_bpe_merges_lowest_rank_first_then_leftmost(word, n_merges):
    pairs = [("b", "c"), ("a", "a"), ("a", "b"), ("aa", "aa"), ("a", "bc")]
    assert (
        count_merges(word, {pair: rank for rank, pair in enumerate(pairs)}) == n_merges
    )


def test_word_cache_is_cleared_when_full():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or list(map(len, words)), max_bytes=400
    )
    results = [cache(words) for words in ([b"a", b"bb"], [b"bb", b"ccc"], [b"a"])]
    assert results == [[1, 2], [2, 3], [1]]
    assert cache_misses == ["a", "bb", "ccc", "a"]


def test_token_counts(spark, corpus):
    texts = read_texts(corpus)
    expected = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for (doc_id, text), ids in zip(
            texts.items(), encode_with_reference_tokenizer(BYTE_BPE, texts.values())
        )
    ]
    assert_same_rows(queries.token_counts(spark, corpus), expected)


def test_count_tokens_preserves_duplicate_rows_and_extra_columns(spark):
    docs = documents(spark, [(None, "a b"), (1, "a"), (1, "a")])
    docs = with_clashing_columns(docs, "n_tokens", "_computed")
    result = count_tokens(docs, resolve_vocabulary_path(BYTE_BPE))
    assert result.columns == docs.columns
    expected = [(None, 2, "theirs"), (1, 1, "theirs"), (1, 1, "theirs")]
    assert_same_rows(result.select("doc_id", "n_tokens", "_computed"), expected)


def test_count_tokens_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark), resolve_vocabulary_path(WORD_BPE))


def test_token_id_files(spark, corpus):
    texts = dict(sorted(read_texts(corpus).items()))
    encoded = [
        [*ids, 2] for ids in encode_with_reference_tokenizer(WORD_BPE, texts.values())
    ]
    starts = accumulate(map(len, encoded), initial=0)
    expected = zip(texts, starts, map(len, encoded), map(ids_crc32, encoded))
    assert_same_rows(queries.token_id_files(spark, corpus), expected)


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_token_files_can_be_memory_mapped(spark, tmp_path, end_id, dtype):
    texts = [generate_text(seed, seed) for seed in range(40)]
    output_dir = tmp_path / "token files"
    docs = documents(spark, reversed(list(enumerate(texts))))
    write_token_files(
        docs, str(output_dir), resolve_vocabulary_path(BYTE_BPE), end_id, n_parts=4
    )

    parts = pq.read_table(output_dir / "manifest").sort_by("part").to_pylist()
    actual = []
    for part in parts:
        assert part["base"] == sum(map(len, actual))
        tokens = np.memmap(output_dir / f"{part['name']}.tokens", dtype)
        offsets = np.memmap(output_dir / f"{part['name']}.offsets", "<u8")
        actual += [ids.tolist() for ids in np.split(tokens, offsets[1:-1])]
    assert len(parts) == 4
    assert actual == [
        [*ids, end_id] for ids in encode_with_reference_tokenizer(BYTE_BPE, texts)
    ]


def test_writes_rows_with_null_or_duplicate_ids(spark, tmp_path):
    docs = documents(spark, [(5, "b"), (None, "c"), (5, "a"), (5, "a"), (-1, None)])
    docs = with_clashing_columns(docs, "ids", "start")
    vocabulary_path = resolve_vocabulary_path(BYTE_BPE)
    write_token_files(docs, str(tmp_path), vocabulary_path, end_id=2)
    a, b, c = (
        pack_ids([*ids, 2]) for ids in encode_with_reference_tokenizer(BYTE_BPE, "abc")
    )
    expected = [(None, 0, c), (-1, 2, pack_ids([2])), (5, 3, a), (5, 5, a), (5, 7, b)]
    assert_same_rows(read_token_files(spark, str(tmp_path)).drop("n_tokens"), expected)
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), vocabulary_path, end_id=2)


def test_reader_ignores_orphan_files_and_detects_truncation(spark, tmp_path):
    write_token_files(
        documents(spark, ["a b c"]), str(tmp_path), resolve_vocabulary_path(BYTE_BPE), 2
    )
    (token_file,) = tmp_path.glob("*.tokens")
    (tmp_path / "000000-failed.tokens").write_bytes(token_file.read_bytes())
    assert read_token_files(spark, str(tmp_path)).count() == 1
    token_file.write_bytes(token_file.read_bytes()[:-2])
    with pytest.raises(Exception, match="differ from the manifest"):
        read_token_files(spark, str(tmp_path)).count()
