"""Measure term distribution divergence between sources, and find their overrepresented terms.

Within a language, each source has a smoothed rate for every retained term, with a single *floor*
rate for all terms it lacks. The distance between two sources is the L1 distance between their
rates. It is decomposed into three parts so that absent terms are never materialized:

- the difference between the two floors, applied to every term;
- the delta of each source's own terms against the other's floor, from a histogram of its rates;
- a correction for terms present in both sources.

Corrections are computed with frequent-pattern trees (FP-trees). Each term is a path of its nonzero
counts in source order. Identical paths are inserted once with their multiplicity and common
prefixes share nodes, so each node-ancestor pair is visited once, however many terms contain it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
)

from scrapledger.llm.arrays import (
    sizes_to_offsets,
    changes,
    chunk_by_size,
    to_numpy_columns,
    offsets_to_segment_ids,
)
from scrapledger.llm.frames import map_batches, get_shuffle_partitions, to_utf8_bytes
from scrapledger.llm.words import split_on_delimiters
from scrapledger.operators.joins import lookup_join
from scrapledger.session import stored

_GROUP_KEY = ("lang", "source")
_TERM_COUNTS_SCHEMA = (
    "lang binary, source binary, term binary, n bigint, n_documents bigint"
)
_CORRECTIONS_SCHEMA = "low bigint, high bigint, change bigint"
# Term counts are pre-aggregated in Python over this many bytes of text before rows are emitted.
_TERM_COUNT_BATCH_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class DivergenceConfig:
    """Settings for term filtering, rate smoothing and the number of terms reported per source.

    Given V retained terms with N total occurrences, a term that occurs n times has the rate
    ``1 + floor(scale * (n + smoothing) / (N + smoothing * V))``. ``tree_nodes`` limits the size of
    the tree a task holds in memory and does not affect the result.
    """

    min_documents: int = 30
    smoothing: int = 5
    scale: int = 1_000_000_000
    top_terms: int = 50
    tree_nodes: int = 250_000

    def __post_init__(self):
        if min(self.smoothing, self.scale, self.tree_nodes) < 1:
            raise ValueError("smoothing, scale and tree_nodes must be at least 1")

    def rate(self, n: Column, total: Column) -> Column:
        """Return the exact smoothed rate over ``n_terms`` terms, or 0 if there are no terms."""
        numerator = (n + self.smoothing).cast("decimal(19, 0)") * self.scale
        denominator = total + self.smoothing * col("n_terms")
        return when(
            denominator > 0, 1 + call_function("div", numerator, denominator)
        ).otherwise(0)


def source_divergence(
    docs: DataFrame, config: DivergenceConfig = DivergenceConfig()
) -> DataFrame:
    """Return ``(lang, source, part, item, value, rank)`` rows for each language and source.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Each language
    retains the terms that appear in at least ``min_documents`` of its documents. In 'pair' rows,
    ``item`` is each other source in the language and ``value`` is the L1 distance between their
    rates. 'term' rows list the source's own terms that most exceed the language-wide rate, with the
    excess as ``value``. Ranks start at 1 within each part, by descending value, with ties broken by
    ``item`` in ascending UTF-8 order.

    Null text, language and source values are treated as empty strings. Sources with no retained
    terms are still compared, and all distances are 0 in a language with none. Texts and terms are
    never truncated, and duplicate rows count as separate documents. No other columns are read.
    """
    term_stats = stored(_aggregate_by_term(docs, config), "term-rows")
    counts = term_stats.select("lang", "term", "n_in_lang", inline("counts"))
    source_stats = stored(
        _compute_source_stats(docs, term_stats, counts, config), "sources"
    )
    term_rates = lookup_join(counts, source_stats, _GROUP_KEY, "inner")
    term_rates = term_rates.withColumn("rate", config.rate(col("n"), col("total")))

    excess = col("rate") - config.rate(col("n_in_lang"), col("lang_total"))
    terms = term_rates.select(
        *_GROUP_KEY, col("term").alias("item"), excess.alias("value")
    )
    terms = _rank_items(terms.where("value > 0"), "term").where(
        col("rank") <= config.top_terms
    )
    return _rank_items(
        _compute_pairwise_distances(term_rates, source_stats, config), "pair"
    ).unionByName(terms)


def _aggregate_by_term(docs: DataFrame, config: DivergenceConfig) -> DataFrame:
    """Return one row per language and retained term, with an array of per-source counts."""
    texts = docs.select(
        *(to_utf8_bytes(name).alias(name) for name in (*_GROUP_KEY, "text"))
    )
    key_cols = [col(name).cast("string").alias(name) for name in (*_GROUP_KEY, "term")]
    return (
        map_batches(texts, _count_terms, _TERM_COUNTS_SCHEMA)
        .groupBy(*key_cols)
        .agg(F.sum("n").alias("n"), F.sum("n_documents").alias("n_documents"))
        .groupBy("lang", "term")
        .agg(
            F.sum("n").alias("n_in_lang"),
            F.sum("n_documents").alias("n_documents"),
            collect_list(struct("source", "n")).alias("counts"),
        )
        .where(col("n_documents") >= config.min_documents)
    )


def _compute_source_stats(
    docs: DataFrame, term_stats: DataFrame, counts: DataFrame, config: DivergenceConfig
) -> DataFrame:
    """Return one row per language and source, with a surrogate key, both totals and a floor rate."""
    source_keys = docs.select(
        *(to_utf8_bytes(name).cast("string").alias(name) for name in _GROUP_KEY)
    )
    source_counts = source_keys.withColumn("n", lit(0)).unionByName(
        counts.select(*_GROUP_KEY, "n")
    )
    lang_totals = term_stats.groupBy("lang").agg(
        count("*").alias("n_terms"), F.sum("n_in_lang").alias("lang_total")
    )
    source_totals = source_counts.groupBy(*_GROUP_KEY).agg(F.sum("n").alias("total"))
    return (
        lookup_join(source_totals, lang_totals, ["lang"])
        .fillna(0)
        .withColumns(
            {
                "floor": config.rate(lit(0), col("total")),
                "group": monotonically_increasing_id(),
            }
        )
    )


def _compute_pairwise_distances(
    term_rates: DataFrame, source_stats: DataFrame, config: DivergenceConfig
) -> DataFrame:
    """Return ``(lang, source, item, value)`` for every ordered pair of sources in a language."""
    deltas = _compute_baseline_deltas(term_rates, source_stats).unionByName(
        _compute_corrections(term_rates, config)
    )
    pair_deltas = deltas.groupBy("low", "high").agg(F.sum("change").alias("change"))
    directed_pairs = pair_deltas.withColumn("group", explode(array("low", "high")))
    directed_pairs = directed_pairs.withColumn(
        "other", col("low") + col("high") - col("group")
    )
    other_sources = source_stats.select("group", "source", "floor").toDF(
        "other", "item", "other_floor"
    )
    pairs = lookup_join(
        lookup_join(directed_pairs, source_stats, ["group"]), other_sources, ["other"]
    )
    distance = col("n_terms") * F.abs(col("floor") - col("other_floor")) + col("change")
    return pairs.select(*_GROUP_KEY, "item", distance.alias("value"))


def _compute_baseline_deltas(
    term_rates: DataFrame, source_stats: DataFrame
) -> DataFrame:
    """Compute each source's contribution to its distances, assuming it shares no terms."""
    bin_cols = ["lang", "group", "floor", "rate"]
    # Add a zero-count bin per source so that a pair of sources with no terms still gets a row.
    empty_bins = source_stats.withColumn("rate", col("floor")).select(
        *bin_cols, lit(0).alias("count")
    )
    histogram = term_rates.groupBy(*bin_cols).count().unionByName(empty_bins)
    histogram = histogram.repartition(
        get_shuffle_partitions(term_rates), "group", "rate"
    )
    other_sources = source_stats.select("lang", "group", "floor").toDF(
        "lang", "other", "other_floor"
    )
    rate_diff, floor_diff = (
        F.abs(col(name) - col("other_floor")) for name in ("rate", "floor")
    )
    return (
        lookup_join(histogram, other_sources, ["lang"], "inner")
        .where(col("group") != col("other"))
        .select(
            least("group", "other").alias("low"),
            greatest("group", "other").alias("high"),
            (col("count") * (rate_diff - floor_diff)).alias("change"),
        )
    )


def _compute_corrections(term_rates: DataFrame, config: DivergenceConfig) -> DataFrame:
    """Compute partial sums of the corrections for shared terms.

    Paths are sorted within each partition so that those with a common prefix share a tree.
    """
    path = sort_array(collect_list(struct("group", "rate", "floor"))).alias("path")
    paths = (
        term_rates.groupBy("lang", "term")
        .agg(path)
        .repartition(get_shuffle_partitions(term_rates), "path")
    )
    sorted_paths = paths.groupBy("path").count().sortWithinPartitions("path")
    return map_batches(
        sorted_paths,
        partial(_compute_batch_corrections, max_nodes=config.tree_nodes),
        _CORRECTIONS_SCHEMA,
    )


def _rank_items(df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_GROUP_KEY).orderBy(desc("value"), "item")
    )
    return df.select(
        *_GROUP_KEY, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _count_terms(batch: pa.RecordBatch) -> Iterator[list]:
    """Yield term and document frequencies per language, source and term in a batch."""
    order = pc.sort_indices(
        batch, [(name, "ascending") for name in _GROUP_KEY]
    ).to_numpy()
    sizes = pc.binary_length(batch["text"]).to_numpy()
    for start, end in chunk_by_size(sizes[order], _TERM_COUNT_BATCH_BYTES):
        docs = batch.take(order[start:end])
        terms, offsets = split_on_delimiters(
            docs["text"], _is_term_delimiter, lower_case=True
        )
        key_codes = (
            docs[name].dictionary_encode().indices.to_numpy() for name in _GROUP_KEY
        )
        group_ids = np.cumsum(changes(*key_codes))
        packed_keys = terms.indices.to_numpy().astype(
            np.int64
        ) << 32 | offsets_to_segment_ids(offsets)
        packed_keys.sort()
        term_ids, row_ids = packed_keys >> 32, packed_keys & 0xFFFFFFFF
        run_starts = np.flatnonzero(changes(term_ids, group_ids[row_ids]))
        run_offsets = np.append(run_starts, len(packed_keys))
        yield [
            *(docs[name].take(row_ids[run_starts]) for name in _GROUP_KEY),
            terms.dictionary.take(term_ids[run_starts]),
            np.diff(run_offsets),
            np.diff(sizes_to_offsets(changes(packed_keys))[run_offsets]),
        ]


def _is_term_delimiter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the non-letter ASCII bytes in lowercased text."""
    return (data < 0x80) & (data - np.uint8(ord("a")) >= 26)


def _compute_batch_corrections(batch: pa.RecordBatch, max_nodes: int) -> Iterator[list]:
    for start, end in chunk_by_size(
        batch["path"].value_lengths().to_numpy(), max_nodes
    ):
        yield from PatternTree(
            batch["path"][start:end], batch["count"][start:end]
        ).corrections()


class PatternTree:
    """Prefix tree over paths of ``(group, rate, floor)``, weighted by path multiplicity.

    A node's ``weight`` is the number of terms whose path passes through it. The ``parent`` of a
    path's first node is -1.
    """

    def __init__(self, paths: pa.Array, multiplicities: pa.Array):
        entries = pa.RecordBatch.from_struct_array(paths.flatten())
        groups, rates, floors = to_numpy_columns(entries, "group", "rate", "floor")
        lengths = paths.value_lengths().to_numpy()
        items = list(zip(groups.tolist(), rates.tolist()))
        nodes = {}
        visited = []
        for start, end in pairwise(sizes_to_offsets(lengths).tolist()):
            node = -1
            for item in items[start:end]:
                node = nodes.setdefault((node, item), len(nodes))
                visited.append(node)

        first_visits = np.unique(visited, return_index=True)[1]
        self.parent = np.array([parent for parent, _ in nodes])
        self.group, self.rate, self.floor = (
            column[first_visits] for column in (groups, rates, floors)
        )
        self.weight = np.zeros(len(nodes), np.int64)
        np.add.at(self.weight, visited, np.repeat(multiplicities.to_numpy(), lengths))

    def corrections(self) -> Iterator[list[np.ndarray]]:
        """Yield ``(low, high, change)`` per pair of groups, one ancestor level at a time."""
        groups, group_idx = np.unique(self.group, return_inverse=True)
        nodes = np.flatnonzero(self.parent >= 0)
        ancestors = self.parent[nodes]
        while len(nodes):
            rate, floor = self.rate[nodes], self.floor[nodes]
            other_rate = self.rate[ancestors]
            other_floor = self.floor[ancestors]
            baseline = (
                abs(rate - other_floor)
                + abs(floor - other_rate)
                - abs(floor - other_floor)
            )
            keys = group_idx[ancestors] * len(groups) + group_idx[nodes]
            pairs, pair_idx = np.unique(keys, return_inverse=True)
            sums = np.zeros(len(pairs), np.int64)
            np.add.at(
                sums, pair_idx, self.weight[nodes] * (abs(rate - other_rate) - baseline)
            )
            yield [groups[pairs // len(groups)], groups[pairs % len(groups)], sums]

            ancestors = self.parent[ancestors]
            nodes = nodes[ancestors >= 0]
            ancestors = ancestors[ancestors >= 0]
