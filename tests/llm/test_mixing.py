"""Test that raked sampling probabilities and the resulting sample meet the target shares."""

import struct
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from xxhash import xxh64_intdigest

from scrapledger.llm import queries, recipe
from scrapledger.llm.mixing import mix, rake, compute_tempered_targets
from scrapledger.llm.topics import with_topics
from scrapledger.operators.joins import BROADCAST_BYTES_SETTING
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import read_texts, with_clashing_columns, words_of

CELLS_SCHEMA = "source string, lang string, n_tokens bigint"
UNIFORM_TARGETS = {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.5, "fr": 0.5}}


def make_cells_df(spark, token_counts):
    keys = [(source, lang) for source in "ab" for lang in ("en", "fr")]
    return make_df(
        spark, CELLS_SCHEMA, [(*key, n) for key, n in zip(keys, token_counts)]
    )


def probabilities(df):
    return [row.probability for row in df.orderBy("source", "lang").collect()]


def test_raking_matches_iterative_proportional_fitting(spark):
    tokens = np.array([[900, 300], [200, 400]])
    weights = tokens.astype(float)
    for _ in range(100):
        weights *= 180 / weights.sum(axis=1, keepdims=True)
        weights *= 180 / weights.sum(axis=0, keepdims=True)
    rates = rake(
        make_cells_df(spark, tokens.ravel().tolist()), UNIFORM_TARGETS, token_share=0.2
    )
    assert probabilities(rates) == pytest.approx((weights / tokens).ravel(), abs=1e-4)


def test_other_cells_compensate_for_saturated_cell(spark):
    rates = rake(
        make_cells_df(spark, [1000, 500, 480, 20]), UNIFORM_TARGETS, token_share=0.4
    )
    assert probabilities(rates) == pytest.approx(
        [20 / 1000, 380 / 500, 380 / 480, 1], abs=0.005
    )


def test_infeasible_target_caps_probability_at_one_and_warns(spark, caplog):
    rates = rake(
        make_cells_df(spark, [495, 495, 5, 5]),
        {"source": UNIFORM_TARGETS["source"]},
        token_share=0.5,
    )
    assert_same_rows(rates, [("a", 990, 250 / 990, 0.0), ("b", 10, 1.0, 1 - 10 / 250)])
    assert "missed by 48.0%" in caplog.text


def test_tempering_flattens_distribution_and_preserves_null_share(spark):
    rows = [("a", None, 640), ("b", None, 160), ("c", None, 100), (None, None, 100)]
    targets = compute_tempered_targets(make_df(spark, CELLS_SCHEMA, rows), exponent=0.5)
    sqrt_counts = np.sqrt([640, 160, 100])
    expected = dict(zip("abc", 0.9 * sqrt_counts / sqrt_counts.sum())) | {None: 0.1}
    assert dict(targets["source"].collect()) == pytest.approx(expected)
    assert dict(targets["lang"].collect()) == {None: 1.0}


def test_high_cardinality_sources_get_individual_targets(spark):
    tokens = 20_000 // np.arange(1, 1001)
    rows = [(n, "x " * int(size), "en", f"s{n}") for n, size in enumerate(tokens)]
    docs = make_df(
        spark, "doc_id bigint, text string, lang string, source string", rows
    )
    target_tokens = 0.6 * tokens.sum() * tokens**0.7 / (tokens**0.7).sum()
    actual = [
        row.probability
        for row in recipe.with_sampling_mix(docs).orderBy("doc_id").collect()
    ]
    assert actual == pytest.approx(
        np.minimum(target_tokens / tokens, 1).tolist(), abs=1e-3
    )


def test_probabilities_match_with_and_without_broadcast(spark, settings):
    keys = [
        (source, lang) for source in ("a", "b", None) for lang in ("en", "fr", None)
    ]
    rows = [(n, *key, 900 // (n + 1)) for n, key in enumerate(keys)]
    docs = make_df(spark, f"doc_id bigint, {CELLS_SCHEMA}", rows)
    targets = compute_tempered_targets(docs.drop("doc_id"))
    expected = probabilities(mix(docs, targets, token_share=0.2))
    settings(BROADCAST_BYTES_SETTING, 0)
    assert min(expected) > 0
    assert probabilities(mix(docs, targets, token_share=0.2)) == pytest.approx(expected)


def test_sample_meets_target_shares_without_python_udfs_or_shuffle(spark, capsys):
    n = col("id")
    docs = spark.range(200_000, numPartitions=2).select(
        n.alias("doc_id"),
        when(n % 3 == 0, "hot")
        .when(n % 11 > 0, (n % 7).cast("string"))
        .alias("source"),
        when(n % 5 + n % 3 < 2, "fr").otherwise("en").alias("lang"),
        (n % 13 % 2).alias("topic"),
        (n % 100).alias("n_tokens"),
    )
    targets = {
        "source": {"hot": 0.1, "1": 0.0},
        "lang": {"fr": 0.3},
        "topic": {"0": 0.6},
    }
    sample = mix(docs, targets, token_share=0.3).where("sampled")
    sample.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan.replace(
        "BroadcastExchange", ""
    )

    sample = sample.groupBy(*targets).agg(F.sum("n_tokens").alias("n")).toPandas()
    assert sample.n.sum() == pytest.approx(0.3 * 200_000 * 49.5, rel=0.02)
    for column, shares in targets.items():
        for value, share in shares.items():
            actual = (
                sample.n[sample[column].astype(str) == value].sum() / sample.n.sum()
            )
            assert actual == pytest.approx(share, abs=0.01)


def test_source_mixing(spark, corpus):
    rows = queries.source_mixing(spark, corpus).collect()
    expected = {
        doc_id: len(words_of(text)) for doc_id, text in read_texts(corpus).items()
    }
    assert_same_rows([(row.doc_id, row.n_tokens) for row in rows], expected.items())
    assert all(0 <= row.probability <= 1 for row in rows)


@pytest.fixture(scope="module")
def generated_mix(spark, medium_data):
    return queries.source_mixing(spark, medium_data).toPandas()


def test_generated_mix_matches_tempered_marginals(generated_mix):
    docs = generated_mix.copy()
    docs["expected"] = docs.n_tokens * docs.probability
    for column in ("source", "lang", "topic"):
        marginal = docs.groupby(column)[["n_tokens", "expected"]].sum()
        target = (
            0.6
            * marginal.n_tokens.sum()
            * marginal.n_tokens**0.7
            / (marginal.n_tokens**0.7).sum()
        )
        assert marginal.expected.tolist() == pytest.approx(target.tolist(), rel=0.005)


def test_query_matches_numpy_three_way_raking(generated_mix):
    docs = generated_mix
    rate = np.full(len(generated_mix), 0.6)
    tokens = docs.n_tokens.to_numpy()
    for _ in range(500):
        for column in ("topic", "lang", "source"):
            codes = np.unique(docs[column], return_inverse=True)[1]
            tempered = np.bincount(codes, tokens) ** 0.7
            target_tokens = 0.6 * tokens.sum() * tempered / tempered.sum()
            rate *= (target_tokens / np.bincount(codes, np.minimum(rate, 1) * tokens))[
                codes
            ]
    assert docs.probability.tolist() == pytest.approx(
        np.minimum(rate, 1).tolist(), abs=1e-3
    )
    assert docs.target_gap.max() < 1e-3

    seed = xxh64_intdigest(b"mix 0", 42)
    draws = [
        xxh64_intdigest(struct.pack("<q", doc_id), seed) / 2**64
        for doc_id in docs.doc_id
    ]
    assert docs.sampled.tolist() == (draws < docs.probability).tolist()


def test_uses_existing_topic_and_token_count_columns(spark):
    rows = [(1, "cars", 900, "one"), (2, "bikes", 100, "two words")]
    docs = make_df(
        spark, "doc_id bigint, topic string, n_tokens int, text string", rows
    )
    mixed = recipe.with_sampling_mix(
        docs.withColumns({"lang": lit("en"), "source": lit("web")})
    )
    expected = [("cars", 900, 500 / 900), ("bikes", 100, 1.0)]
    assert_same_rows(
        mixed.select("topic", "n_tokens", "probability"), expected, tolerance=1e-3
    )


def test_learned_topics_separate_subjects_by_vocabulary(spark):
    rng = Random(1)

    def make_text(lang, subject):
        common_words = rng.choices([f"{lang}{n}" for n in range(10)], k=80)
        return " ".join(
            common_words + rng.choices([f"{lang}{subject}{n}" for n in range(40)], k=40)
        )

    labels = [*product(("en", None), ("cars", "food", "law"))] * 40
    rows = [
        (n, lang, subject, make_text(lang, subject))
        for n, (lang, subject) in enumerate(labels)
    ]
    edge_cases = [rows[0], (None, "en", None, None), (None, "fr", None, " ")]
    docs = make_df(
        spark,
        "doc_id bigint, lang string, subject string, text string",
        rows + edge_cases,
    )
    result = with_topics(with_clashing_columns(docs, "id", "digest", "topic"))
    actual = result.select("lang", "topic", "subject", "n_words").collect()
    assert Counter((row.topic is None, row.n_words) for row in actual) == {
        (0, 120): 241,
        (1, 0): 2,
    }
    assert len({row[:3] for row in actual}) == len({row[:2] for row in actual})


def test_handles_nulls_duplicate_rows_and_extra_columns(spark):
    rows = [(1, "a", 10), (1, "a", 10), (None, None, 10), (2, "b", None), (3, "b", -5)]
    docs = make_df(spark, "doc_id bigint, source string, n_tokens bigint", rows)
    docs = with_clashing_columns(docs, "probability", "rate", "_cell")
    mixed = mix(docs, {"source": {"a": 0.5, "b": 0.0}}, token_share=0.5)
    assert mixed.columns == [*docs.columns, "sampled", "target_gap"]
    expected = [(1, 0.375), (1, 0.375), (None, 0.75), (2, 0.0), (3, 0.0)]
    assert_same_rows(mixed.select("doc_id", "probability"), expected)


@pytest.mark.parametrize(
    ("targets", "share"),
    [({}, 0.5), (UNIFORM_TARGETS, 0), ({"lang": {"en": 0.7, "fr": 0.7}}, 0.5)],
)
def test_rejects_invalid_targets_or_token_share(spark, targets, share):
    with pytest.raises(ValueError):
        rake(make_cells_df(spark, [1, 1, 1, 1]), targets, share)
