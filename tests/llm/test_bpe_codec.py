"""Test the tokenization automaton against naive BPE merging and the ``tokenizers`` library."""

import json
from hashlib import sha256
from itertools import product
from random import Random

import pytest
from tokenizers import Tokenizer

from scrapledger.llm import queries
from scrapledger.llm.automaton import compile_merges
from scrapledger.llm.bpe_codec import decode_ids, encode_texts
from scrapledger.llm.recipe import BYTE_BPE, WORD_BPE
from scrapledger.llm.vocabulary import read_vocabulary, resolve_vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_reference_tokenizer,
    read_texts,
    with_clashing_columns,
)


def reference_bpe_merge(symbols, merges):
    tokens = list(symbols)
    for left, right, merged in merges:
        index = 0
        while index < len(tokens) - 1:
            if tokens[index : index + 2] == [left, right]:
                tokens[index : index + 2] = [merged]
            index += 1
    return tokens


def random_merges(rng, n_symbols, n_merges):
    """Generate random merges of known tokens, including self-merges and ones that never apply."""
    pairs = {}
    while len(pairs) < n_merges:
        known_tokens = range(n_symbols + len(pairs))
        pair = tuple(
            rng.choices(known_tokens, [1 / (1 + token) for token in known_tokens], k=2)
        )
        pairs.setdefault(pair, len(known_tokens))
    return [(*pair, merged) for pair, merged in pairs.items()]


@pytest.mark.parametrize("seed", range(30))
def test_automaton_matches_reference_bpe_on_all_short_words(seed):
    n_symbols = 1 + seed % 3
    merges = random_merges(Random(seed), n_symbols, n_merges=14)
    automaton = compile_merges(range(n_symbols), merges)
    for length in range({1: 60, 2: 10, 3: 7}[n_symbols]):
        for word in product(range(n_symbols), repeat=length):
            assert automaton.encode(word) == reference_bpe_merge(word, merges)


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="out of order"):
        compile_merges([0], [(1, 0, 2), (0, 0, 1)])


def test_round_trip_query_matches_reference_tokenizer(spark, corpus):
    texts = read_texts(corpus)
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(WORD_BPE))
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, ids in zip(
            texts, encode_with_reference_tokenizer(WORD_BPE, texts.values())
        )
    ]
    assert_same_rows(queries.bpe_round_trip(spark, corpus), expected)


@pytest.mark.parametrize("vocabulary", [WORD_BPE, BYTE_BPE])
def test_encode_and_decode_match_reference_tokenizer_on_fuzzed_texts(spark, vocabulary):
    rng = Random(4)
    path = resolve_vocabulary_path(vocabulary)
    fragments = [
        *"".join(filter(None, EDGE_CASE_TEXTS[:-1])),
        "<|endoftext|>",
        "</w>",
        "'ll",
        "the",
        "̸",
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)
    ]
    texts = [*EDGE_CASE_TEXTS, *fuzzed_texts, "ab" * 100_000]
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(encode_with_reference_tokenizer(vocabulary, texts))
    ]
    result = decode_ids(encode_texts(documents(spark, texts), path), path)
    assert_same_rows(result.select("doc_id", "ids", "decoded"), expected)


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    path = resolve_vocabulary_path(BYTE_BPE)
    rows = [(1, "Déjà vu"), (1, "Déjà vu"), (None, None)]
    docs = with_clashing_columns(documents(spark, rows), "ids", "decoded", "_computed")
    result = decode_ids(encode_texts(docs, path), path)
    assert result.columns == docs.columns
    expected = [(1, "Déjà vu", "theirs")] * 2 + [(None, "", "theirs")]
    assert_same_rows(result.select("doc_id", "decoded", "_computed"), expected)


def test_decode_skips_invalid_ids_and_replaces_truncated_utf8(spark):
    (hello_id,), (partial_id, *_) = encode_with_reference_tokenizer(
        BYTE_BPE, ["hello", "\N{AUTOMOBILE}"]
    )
    id_sequences = [
        None,
        [],
        [hello_id, None, -1, 10**6, hello_id],
        [partial_id, hello_id],
    ]
    df = spark.createDataFrame(list(enumerate(id_sequences)), "n int, ids array<int>")
    expected = enumerate(["", "", "hellohello", "\N{REPLACEMENT CHARACTER}hello"])
    assert_same_rows(
        decode_ids(df, resolve_vocabulary_path(BYTE_BPE)).drop("ids"), expected
    )


def test_supports_space_preserving_pre_tokenizer_and_rejects_bpe_dropout(
    spark, tmp_path
):
    config = json.loads(read_vocabulary(resolve_vocabulary_path(WORD_BPE)))
    path = tmp_path / "own.json"
    config["pre_tokenizer"]["pretokenizers"].pop(0)
    path.write_text(json.dumps(config))
    expected = Tokenizer.from_file(str(path)).encode("One two, three.").ids
    assert (
        encode_texts(documents(spark, ["One two, three."]), str(path)).first().ids
        == expected
    )

    path.write_text(
        json.dumps({**config, "model": {**config["model"], "dropout": 0.1}})
    )
    with pytest.raises(ValueError, match="plain BPE"):
        encode_texts(documents(spark), str(path))
