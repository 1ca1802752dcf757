"""Test the divergence audit against a dense reference implementation. All texts are synthetic."""

import re
from collections import Counter, defaultdict
from random import Random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from scrapledger.llm import queries
from scrapledger.llm.divergence import DivergenceConfig, PatternTree, source_divergence
from scrapledger.llm.divergence_sql import SOURCE_DIVERGENCE
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns

INPUT_SCHEMA = "lang string, source string, text string"


def reference_audit(rows, config):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        term_counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))

    for lang, sources in term_counts.items():
        vocab = [
            term for term, n in doc_freqs[lang].items() if n >= config.min_documents
        ]

        def compute_rates(counts):
            smoothed = {term: counts[term] + config.smoothing for term in vocab}
            total = sum(smoothed.values())
            return {term: 1 + config.scale * n // total for term, n in smoothed.items()}

        baseline = compute_rates(sum(sources.values(), Counter()))
        source_rates = {
            source: compute_rates(counts) for source, counts in sources.items()
        }
        for source, rates in source_rates.items():
            others = source_rates.keys() - {source}
            distances = {
                other: sum(abs(rates[t] - source_rates[other][t]) for t in vocab)
                for other in others
            }
            terms = {
                t: rates[t] - baseline[t]
                for t in vocab
                if sources[source][t] and rates[t] > baseline[t]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", terms, config.top_terms),
            ):
                ranking = sorted(
                    values, key=lambda item: (-values[item], item.encode())
                )[:limit]
                for rank, item in enumerate(ranking, 1):
                    yield lang, source, part, item, values[item], rank


def test_query_matches_reference_sql(spark, corpus):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'"
        )
        expected = connection.sql(SOURCE_DIVERGENCE).to_arrow_table()
    result = queries.source_divergence_audit(spark, corpus)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize("tree_nodes", [1, 100_000])
def test_matches_dense_reference_with_edge_cases_and_source_skew(spark, tree_nodes):
    rng = Random(2)
    words = [a + b for a in "abcÉéZ漢" for b in ("", "x", "Y", "9z", "_q")]
    sources = ["hot"] * 9 + [None, "", "é", "Z", *(f"s{n}" for n in range(14))]
    texts = [" ".join(rng.choices(words, k=rng.randrange(9))) for _ in range(300)]
    rows = [
        (rng.choice(["en", "fr", None, ""]), rng.choice(sources), text)
        for text in [*texts, *EDGE_CASE_TEXTS * 12]
    ]
    rows += [
        *rows[:20],
        ("en", "silent", None),
        ("bare", "one", "rare"),
        ("bare", "two", "12"),
    ]
    rows += [("alone", "only", "same words")] * 3
    config = DivergenceConfig(min_documents=3, top_terms=4, tree_nodes=tree_nodes)
    docs = with_clashing_columns(
        make_df(spark, INPUT_SCHEMA, rows), "term", "group", "n", "value"
    )
    expected = list(reference_audit(rows, config))
    assert ("bare", "one", "pair", "two", 0, 1) in expected
    assert_same_rows(source_divergence(docs, config), expected)


def test_rates_are_exact_when_scaled_counts_exceed_64_bits(spark):
    n, total = 7 * 10**12 + 1, 21 * 10**12 - 16
    rate = DivergenceConfig().rate(lit(n), lit(total))
    expected = 1 + 10**9 * (n + 5) // (total + 5 * 7)
    assert spark.sql("SELECT 7 AS n_terms").select(rate).first()[0] == expected


def test_pattern_tree_shares_nodes_for_common_prefixes():
    a, b, c = ({"group": n, "rate": 10 + n, "floor": 1} for n in range(3))
    tree = PatternTree(pa.array([[a, b], [a, b, c], [a, c]]), pa.array([5, 2, 1]))
    assert list(zip(tree.parent, tree.weight)) == [(-1, 8), (0, 7), (1, 2), (0, 1)]
    totals = Counter()
    for low, high, correction in (
        row for batch in tree.corrections() for row in zip(*batch)
    ):
        totals[low, high] += correction
    assert dict(totals) == {(0, 1): 7 * -18, (0, 2): 3 * -18, (1, 2): 2 * -20}
