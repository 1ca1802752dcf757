"""Tests for approximate aggregations and sampling, using exact results as the reference."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, lit

from scrapledger.datasets import DETAIL, TOTALS
from scrapledger.operators import profiling
from scrapledger.queries import quality
from scrapledger.queries.silver_sql import union_datasets_sql, typed
from scrapledger.sources.inputs import InputTables
from tests.compare import to_sorted_rows, run_sql

SAMPLED_COLUMNS = "freq, wst_oper, waste, unit, time_period, obs_value, obs_flag"


def test_approx_cardinality_is_close_to_exact_counts(spark, data_dir):
    exact_sql = f"""
        SELECT dataset, year, count(*), count(DISTINCT geo),
               count(DISTINCT row(freq, wst_oper, waste, unit, geo))
        FROM {typed(union_datasets_sql("api"))} GROUP BY dataset, ROLLUP (year)"""
    estimated = to_sorted_rows(quality.approx_cardinality(spark, data_dir))
    for actual, expected in zip(
        estimated, to_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_duplicates_do_not_change_high_cardinality_estimate(spark):
    constant_columns = {name: lit("2020") for name in TOTALS.key}
    df = spark.range(200_000).withColumns(
        {**constant_columns, "geo": col("id").cast("string")}
    )
    without_duplicates, with_duplicates = (
        to_sorted_rows(profiling.approx_cardinality(input_df, TOTALS).drop("n_rows"))
        for input_df in (df.coalesce(1), df.union(df).repartition(5))
    )
    assert without_duplicates == with_duplicates
    assert without_duplicates[0][1:] == pytest.approx((200_000, 200_000), rel=0.05)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT year, wst_oper, list(value ORDER BY value) FROM {typed("detail_api")}
        WHERE value IS NOT NULL AND wst_oper IN ('GEN', 'DSP', 'RCV', 'RCY') GROUP BY ALL"""
    estimated = to_sorted_rows(quality.approx_tonnage_quantiles(spark, data_dir))
    for actual, (*key, values) in zip(
        estimated, to_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        year, operation, n, min_value, *quantiles, max_value = actual
        assert (year, operation, n, min_value, max_value) == (
            *key,
            len(values),
            values[0],
            values[-1],
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            first_rank = bisect_left(values, value) + 1
            last_rank = bisect_right(values, value)
            assert first_rank <= last_rank
            assert (
                first_rank - 0.002 * n - 1
                <= probability * n
                <= last_rank + 0.002 * n + 1
            )


def test_sample_has_up_to_five_distinct_observations_per_geo(spark, data_dir):
    populations = defaultdict(set)
    samples = defaultdict(list)
    for geo, *observation in to_sorted_rows(
        run_sql(f"SELECT geo, {SAMPLED_COLUMNS} FROM detail_api", data_dir)
    ):
        populations[geo].add(tuple(observation))
    for geo, draw_no, n_population, *observation in to_sorted_rows(
        quality.audit_sample(spark, data_dir)
    ):
        assert (draw_no, n_population) == (len(samples[geo]) + 1, len(populations[geo]))
        samples[geo].append(tuple(observation))
    for geo, population in populations.items():
        assert (
            len(samples[geo])
            == len(population & set(samples[geo]))
            == min(5, len(population))
        )


def test_sample_depends_on_seed_but_not_duplicates_or_partitioning(spark, small_data):
    df = InputTables(spark, small_data).api(DETAIL)
    sample = to_sorted_rows(profiling.audit_sample(df, DETAIL))
    repartitioned_df = df.union(df.where("time_period = '2020'")).repartition(5)
    assert to_sorted_rows(profiling.audit_sample(repartitioned_df, DETAIL)) == sample
    assert to_sorted_rows(profiling.audit_sample(df, DETAIL, seed=2)) != sample


def test_sampling_is_uniform(spark):
    constant_columns = {name: lit("x") for name in (*DETAIL.key, "obs_flag")}
    varying_columns = {"geo": floor(col("id") / 10), "obs_value": col("id") % 10}
    sample = profiling.audit_sample(
        spark.range(40_000).withColumns(constant_columns | varying_columns), DETAIL
    )
    value_counts = Counter(value for (value,) in sample.select("obs_value").collect())
    assert list(value_counts.values()) == pytest.approx([2000] * 10, rel=0.07)
