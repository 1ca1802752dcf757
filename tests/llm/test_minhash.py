"""Test MinHash near-duplicate clusters against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from scrapledger.llm import queries
from scrapledger.llm.components import connected_components
from scrapledger.llm.frames import map_groups
from scrapledger.llm.minhash import MinHashConfig, drop_near_duplicates, near_duplicates
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    max_group_size,
    generate_text,
    find_connected_components,
    read_texts,
    with_clashing_columns,
    words_of,
)


def brute_force_deduplicate(texts: dict, shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in words_of(text)]
        n_windows = max(len(words) - shingle_size + 1, bool(words))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size]) for i in range(n_windows)
        }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if (n := len(left & right)) and 100 * n >= 80 * (len(left) + len(right) - n)
    ]
    roots = find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def make_similar_pairs(
    n_shared: int, n_unique: int, n_pairs: int = 200
) -> list[np.ndarray]:
    rng = np.random.default_rng(1)
    pools = rng.integers(0, 2**64, (n_pairs, n_shared + 2 * n_unique), np.uint64)
    return [hashes for pool in pools for hashes in (pool[n_unique:], pool[:-n_unique])]


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize(("n_shared", "n_own"), [(0, 100), (100, 50), (160, 20)])
def test_jaccard_estimates_are_unbiased(bits, n_shared, n_own):
    minhash = MinHashConfig(bits=bits)
    signatures = minhash.signatures(minhash.minima(make_similar_pairs(n_shared, n_own)))
    assert signatures.shape == (400, 4 * bits)
    estimates = minhash.estimates(signatures).diagonal(1)[::2]
    assert estimates.mean() == pytest.approx(n_shared / 200, abs=0.015)


def test_pairs_at_threshold_share_an_lsh_band_and_pass_estimate_filter():
    minhash = MinHashConfig()
    minima = minhash.minima(make_similar_pairs(160, 20, n_pairs=500))
    keys = minhash.band_keys(minima)
    assert (keys[::2] == keys[1::2]).any(axis=1).all()
    assert (keys[::2] == keys[1::2]).mean() == pytest.approx(0.8**6, abs=0.02)
    estimates = minhash.estimates(minhash.signatures(minima)).diagonal(1)[::2]
    assert estimates.min() > minhash.lowest_estimate()


def test_minhash_dedup(spark, corpus):
    assert_same_rows(
        queries.minhash_dedup(spark, corpus),
        brute_force_deduplicate(read_texts(corpus), 4),
    )


def test_threshold_is_exact_and_clusters_are_transitive(spark):
    def make_word_sequence(start, n_words):
        return " ".join(f"w{n}" for n in range(start, start + n_words))

    at_threshold = [make_word_sequence(0, 104), make_word_sequence(0, 84)]
    below_threshold = [make_word_sequence(200, 105), make_word_sequence(200, 84)]
    chain = [make_word_sequence(400 + 8 * step, 104) for step in (3, 0, 4, 1, 2)]
    texts = [*at_threshold, *below_threshold, *chain, "Ab  cD", "ab\ncd", "É", "é"]
    result = near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.component_id for row in result] == [
        0,
        0,
        2,
        3,
        4,
        4,
        4,
        4,
        4,
        9,
        9,
        11,
        12,
    ]


@pytest.mark.parametrize("worth_sifting", [0, 100], ids=["sifted", "tiled"])
def test_finds_all_duplicates_when_candidate_group_exceeds_block_size(
    spark, monkeypatch, worth_sifting
):
    monkeypatch.setattr("scrapledger.llm.minhash._BLOCKS_WORTH_SIFTING", worth_sifting)
    base_text = generate_text(1, 150)
    texts = [replace_random_words(base_text, seed, seed % 6) for seed in range(120)]
    texts += [
        replace_random_words(texts[seed], 1000 + seed, 2) for seed in range(5, 120, 6)
    ]
    Random(1).shuffle(texts)
    expected = brute_force_deduplicate(dict(enumerate(texts)), 5)
    assert len({root for doc_id, _, root, _ in expected if root != doc_id}) > 10
    assert_same_rows(
        near_duplicates(documents(spark, texts), MinHashConfig(block_size=8)), expected
    )


def test_handles_null_ids_duplicate_ids_and_extra_columns(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    rows = [
        (None, text_a),
        (4, text_a),
        (4, text_a),
        (6, text_a),
        (6, text_b),
        (8, text_b),
        (9, ""),
        (10, ""),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "kept", "root", "_text_hash", "family"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(None, text_a), (4, text_a), (9, ""), (10, "")],
    )


def test_block_size_stays_bounded_with_skewed_rows_and_ids(spark, monkeypatch):
    map_groups_spy = Mock(wraps=map_groups)
    monkeypatch.setattr("scrapledger.llm.minhash.map_groups", map_groups_spy)
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [(1, replace_random_words(text_a, 1, 1)), *[(2, text_a)] * 150]
    rows += [
        (3, text_b),
        *((4, replace_random_words(text_b, seed, 1)) for seed in range(150)),
    ]
    result = near_duplicates(documents(spark, rows), MinHashConfig(block_size=16))
    expected = [(doc_id, 1 if doc_id < 3 else 3) for doc_id, _ in rows]
    assert_same_rows(result.select("doc_id", "component_id"), expected)
    assert max_group_size(map_groups_spy) < 50


def test_connected_components_handles_long_paths_stars_and_loops(spark):
    path = Random(3).sample(range(100, 200), 100)
    edges = [
        *zip(path, path[1:]),
        *((50, leaf) for leaf in range(40, 60)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    roots = find_connected_components(range(200), edges)
    result = connected_components(
        make_df(spark, "a bigint, b bigint", [*edges, (3, None)])
    )
    assert_same_rows(result, [pair for pair in roots.items() if pair[0] != pair[1]])
