"""Scalability tests for large, skewed data: join strategies, row numbering and query plans."""

import re

import pytest
from pyspark.sql.functions import col, count_if, desc, lit, spark_partition_id, when

from scrapledger.operators import joins
from scrapledger.operators.frames import repartition_for_parsing, with_row_number
from scrapledger.operators.gold import build_yearly_panel
from scrapledger.operators.revisions import build_changed_panels
from scrapledger.queries import dashboard, ingest, quality, silver, tonnage
from scrapledger.queries.layers import Layers
from tests.builders import make_df
from tests.compare import assert_same_rows


@pytest.fixture
def plan_of(capsys, settings):
    """Disable automatic broadcast joins and return a function that captures a physical plan."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.maxMetadataStringLength", 1000)

    def get_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_plan


def make_skewed_df(spark, n_rows, value_col, first_key=0):
    """Build a DataFrame where a third of the keys are 0 and a tenth of the rest are null."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 10 != 1, row_id + first_key)
    return spark.range(n_rows, numPartitions=24).select(
        key.alias("key"), row_id.alias(value_col)
    )


@pytest.fixture
def lookup(spark):
    """Return a 1.7 MB lookup table with two rows per even key; the facts reference 50 kB of it."""
    return spark.range(30_000).select((col("id") % 15_000 * 2).alias("key"), "id")


def get_top_join_type(plan):
    return re.search(r"\w+Join", plan)[0]


@pytest.mark.parametrize(
    ("limit", "route"), [(10**7, "BroadcastHash"), (10**5, "SortMerge")]
)
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_is_broadcast_only_within_limit(
    spark, settings, plan_of, lookup, limit, route, how
):
    settings(joins.BROADCAST_BYTES_SETTING, limit)
    settings(joins.SALT_ROWS_SETTING, 1)
    facts_df = make_skewed_df(spark, 900, "fact")
    joined_df = joins.lookup_join(facts_df, lookup, ["key"], how)
    assert get_top_join_type(plan_of(joined_df)) == f"{route}Join"
    assert_same_rows(joined_df, facts_df.join(lookup, "key", how))


@pytest.mark.parametrize(
    ("limit", "route"), [(10**5, "BroadcastHash"), (10**4, "SortMerge")]
)
def test_large_lookup_is_pruned_to_referenced_keys(
    spark, settings, plan_of, lookup, limit, route
):
    settings(joins.BROADCAST_BYTES_SETTING, limit)
    facts_df = make_skewed_df(spark, 900, "fact")
    joined_df = joins.join_lookups(facts_df, {"key": lookup})
    assert get_top_join_type(plan_of(joined_df)) == f"{route}Join"
    assert_same_rows(joined_df, facts_df.join(lookup, "key", "left"))


@pytest.mark.parametrize("sizes", [(600, 300), (600, 12), (12, 600), (12, 12)])
@pytest.mark.parametrize("right_keys", ["true", "key <> 0"])
def test_balanced_full_join_matches_plain_full_join(spark, settings, sizes, right_keys):
    settings(joins.SALT_ROWS_SETTING, 20)
    left_df = make_skewed_df(spark, sizes[0], "a")
    right_df = make_skewed_df(spark, sizes[1], "b", first_key=7).where(right_keys)
    joined_df = joins.balanced_full_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key", "full"))


@pytest.mark.parametrize("join", [joins.balanced_join, joins.balanced_full_join])
def test_hot_key_is_split_across_partitions(spark, settings, join):
    settings("spark.sql.adaptive.enabled", False)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.shuffle.partitions", 32)
    settings(joins.SALT_ROWS_SETTING, 100)
    joined_df = join(
        make_skewed_df(spark, 30_000, "fact"), spark.range(100).toDF("key"), ["key"]
    )
    counts = (
        joined_df.groupBy(spark_partition_id()).agg(count_if(col("key") == 0)).collect()
    )
    assert max(n for _, n in counts) < 10_000 / 3


@pytest.mark.parametrize("n_values", [1, 3000], ids=["equal rows", "distinct rows"])
def test_high_fanout_key_is_split_across_partitions(spark, tmp_path, n_values):
    df = spark.range(3000, numPartitions=1).select(lit("k"), col("id") % n_values)
    df.toDF("key", "a").write.parquet(str(tmp_path / "side"))
    input_df = spark.read.parquet(str(tmp_path / "side"))
    joined_df = joins.balanced_full_join(input_df, input_df.toDF("key", "b"), ["key"])
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9_000_000
    assert max(partition_sizes) < 3_000_000


def test_global_row_numbering_avoids_single_partition(spark, settings, plan_of):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = with_row_number(
        spark.range(5000).repartition(7), col("id") % 2, desc("id")
    )
    assert "SinglePartition" not in plan_of(numbered_df)
    assert numbered_df.rdd.getNumPartitions() == 8
    assert_same_rows(
        numbered_df, enumerate([*range(4998, -1, -2), *range(4999, 0, -2)], start=1)
    )
    assert with_row_number(make_df(spark, "id bigint"), "id").isEmpty()


def test_repartitions_for_parsing_only_with_fewer_partitions_than_cores(spark, plan_of):
    cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_for_parsing(
            spark.range(99, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == cores
    )
    assert "Exchange" not in plan_of(
        repartition_for_parsing(spark.range(99, numPartitions=cores), "id")
    )


def test_silver_does_not_shuffle_observations(spark, small_data, plan_of):
    plan_above_scan = plan_of(silver.silver_detail(spark, small_data)).split(
        "detail_api"
    )[0]
    assert plan_above_scan.count("BroadcastHashJoin") == 5
    assert "Exchange" not in plan_above_scan


@pytest.mark.parametrize("limit", [10**7, 0], ids=["broadcast", "salted"])
def test_gold_plan_eliminates_silver_joins(spark, small_data, settings, plan_of, limit):
    settings(joins.BROADCAST_BYTES_SETTING, limit)
    settings(joins.SALT_ROWS_SETTING, 1)
    plan = plan_of(build_yearly_panel(silver.silver_totals(spark, small_data)))
    assert "Join" not in plan
    assert "source_uri" not in plan


def test_gold_window_and_join_share_one_shuffle(spark, small_data, plan_of):
    plan_above_scan = plan_of(Layers(spark, small_data).gold()).split("totals_api")[0]
    assert plan_above_scan.count("Window [") == 1
    assert plan_above_scan.count("Exchange") == 2
    assert "partial_max" in plan_above_scan


@pytest.mark.parametrize("query", [tonnage.top_waste_categories, quality.audit_sample])
def test_top_n_limit_is_applied_before_shuffle(spark, small_data, plan_of, query):
    assert re.search(r"WindowGroupLimit.*Partial", plan_of(query(spark, small_data)))


def test_older_pulls_are_dropped_before_shuffle_by_area(spark, small_data, plan_of):
    panels_df = build_changed_panels(
        Layers(spark, small_data).table("totals_pulls"), held=None
    )
    assert re.search(r"WindowGroupLimit.*Partial", plan_of(panels_df))


def test_code_filters_are_pushed_down(spark, small_data, plan_of):
    assert "EqualTo(wst_oper,DSP)" in plan_of(
        tonnage.top_waste_categories(spark, small_data)
    )
    assert "EqualTo(waste,EXP)" in plan_of(
        tonnage.domestic_recycling_rate(spark, small_data)
    )


def test_file_validation_uses_no_python_udfs(spark, small_data, plan_of):
    assert "Python" not in plan_of(ingest.ingest_run_report(spark, small_data))


def test_period_comparison_avoids_cross_join(spark, small_data, plan_of):
    plan = plan_of(dashboard.period_comparison(spark, small_data))
    assert not re.search("Cartesian|NestedLoop", plan)
