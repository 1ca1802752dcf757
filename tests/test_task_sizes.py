"""Check that task sizes and shuffle volume stay bounded regardless of compression ratio.

All observations and files are synthetic test data.
"""

from collections import Counter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import broadcast, col, sign, spark_partition_id, when

from scrapledger import session
from scrapledger.datasets import API, DETAIL, EXPORT, TOTALS
from scrapledger.operators import joins, landed, lineage, reconcile, rollup
from scrapledger.plans import bronze, refresh
from scrapledger.plans import reconcile as job
from scrapledger.queries import tonnage
from scrapledger.queries.tonnage_sql import CATEGORY_ROLLUP
from scrapledger.session import stored
from scrapledger.sources.landing import read_landing
from tests.builders import (
    api_csv,
    day,
    make_df,
    landed_file,
    observation,
    uploaded,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows

ROW_LIMIT = 400
FEED_SCHEMA = (
    "dataset string, feed string, freq string, wst_oper string, waste string, unit string, "
    "geo string, time_period string, obs_value string"
)


@pytest.fixture
def n_rows(spark, settings):
    """Set a low per-task row limit and return a row count of at least twice that limit per core."""
    settings("spark.scrapledger.rowsPerTask", ROW_LIMIT)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.shuffle.partitions", 2)
    return 2 * ROW_LIMIT * max(spark.sparkContext.defaultParallelism, 4)


def make_area_rows(spark, table, n_areas, template_row):
    """Build a DataFrame with one row per area, stored in files of ROW_LIMIT / 2 rows."""
    ids_df = spark.range(n_areas, numPartitions=2 * n_areas // ROW_LIMIT)
    template_df = broadcast(make_df(spark, table, [template_row]).drop("geo"))
    return stored(
        ids_df.select(col("id").cast("string").alias("geo")).crossJoin(template_df),
        table,
    )


def largest_task(rows):
    return max(n for _, n in rows.groupBy(spark_partition_id()).count().collect())


def test_reconcile_loads_aggregates_keys_in_bounded_tasks(spark, n_rows, monkeypatch):
    sum_up_keys = reconcile.sum_up_keys
    task_sizes = []

    def sum_up_keys_spy(comparison_df, by):
        keys_df = sum_up_keys(comparison_df, by)
        task_sizes.extend(map(largest_task, (comparison_df, keys_df)))
        return keys_df

    monkeypatch.setattr(reconcile, "sum_up_keys", sum_up_keys_spy)
    load_df = make_area_rows(spark, "totals_api", n_rows, observation("AA", 2020, 1))
    result_df = job.reconcile_loads({TOTALS: job.BronzeLoads(load_df, load_df)})
    assert_same_rows(result_df, [("totals", True, True, 0, 2 * n_rows, True)])
    assert max(task_sizes) <= ROW_LIMIT
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_rollup_shuffles_observations_twice(spark, settings, monkeypatch, capsys):
    def explain_and_store(rows, *_):
        rows.explain()
        return stored(rows, "step")

    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    for name in ("materialize", "stored"):
        monkeypatch.setattr(rollup, name, explain_and_store, raising=False)
    schema = "geo string, year bigint, operation_code string, waste_code string, obs_value double"
    detail_df = make_df(spark, schema, [("AA", 2020, "GEN", "b", 1.0)])
    tree_df = make_df(
        spark, "code string, parent_code string", [("a", None), ("b", "a")]
    )
    assert explain_and_store(rollup.category_rollup(detail_df, tree_df)).count() == 2
    assert capsys.readouterr().out.count("Exchange hashpartitioning(geo") == 2


def test_rollup_with_skewed_group_matches_reference_sql(spark, tmp_path, settings):
    settings(joins.SALT_ROWS_SETTING, 1)
    rng = Random(3)
    tree = [
        {"code": f"c{n}", "parent_code": f"c{rng.randrange(n + 3)}"} for n in range(300)
    ]
    rows = [
        observation(f"g{geo}", 2020, rng.randrange(99), "GEN", "T", waste=f"c{code}")
        for geo, size in enumerate([200, *[8] * 30])
        for code in rng.choices(range(320), k=size)
    ]
    data_dir = write_tables(tmp_path, detail_api=rows, waste_tree=tree)
    assert_matches_sql(
        tonnage.category_rollup(spark, data_dir), CATEGORY_ROLLUP, data_dir
    )


def test_differences_by_area_are_counted_in_bounded_tasks(spark, n_rows, monkeypatch):
    load_df = make_area_rows(spark, "totals_api", n_rows, observation("AA", 2020, 1))
    comparison_df = reconcile.build_comparison_rows(
        load_df, load_df, TOTALS.key, ["geo"], [reconcile.REAL]
    )
    observe, task_sizes = reconcile.observe, []

    def observe_spy(*args):
        task_sizes.extend(
            map(
                largest_task,
                (comparison_df, reconcile.sum_up_keys(comparison_df, ["geo"])),
            )
        )
        return observe(*args)

    monkeypatch.setattr(reconcile, "observe", observe_spy)
    counts_df = reconcile.differences(comparison_df, ["geo"], [reconcile.REAL])
    assert_same_rows(
        counts_df.groupBy("n_matched", "total_diff").count(), [(1, 0, n_rows)]
    )
    assert max(task_sizes) <= ROW_LIMIT


def test_numeric_diff_normalizes_signed_zeros_and_missing_values(spark):
    export_df, api_df = (
        make_df(
            spark,
            "totals_api",
            [observation("AA", 2000 + n, v) for n, v in enumerate(values)],
        )
        for values in (["-0.0", ":", "NaN", None], ["0", None, "x", "0"])
    )
    counts_df = reconcile.diff_counts(export_df, api_df, TOTALS.key)
    assert_same_rows(counts_df.select("value_diff", "numeric_diff"), [(4, 1)])


def feed_observation(feed, geo, year, value, dataset="totals", **overrides):
    return observation(geo, year, value, feed=feed, dataset=dataset, **overrides)


def test_feed_overlap_uses_one_shuffle(spark, tmp_path, monkeypatch, capsys):
    def explain_and_store(rows, purpose):
        rows.explain()
        return stored(rows, purpose)

    monkeypatch.setattr(lineage, "stored", explain_and_store, raising=False)
    monkeypatch.setattr(
        session, "work_folder", lambda _, purpose: f"{tmp_path}/{purpose}"
    )
    df = make_df(
        spark,
        FEED_SCHEMA,
        [feed_observation("a", "AA", 2020, 1), feed_observation("b", "AA", 2020, 2)],
    )
    lineage.feed_overlap(df).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert [path.name for path in tmp_path.iterdir()] == ["overlap"]


@pytest.mark.parametrize("limit", [40, 1_000_000])
def test_feed_overlap_handles_edge_cases_with_and_without_skew(spark, settings, limit):
    settings("spark.scrapledger.rowsPerTask", limit)
    rows = [
        *[feed_observation("a", "AA", 2020, value) for value in (1, 7, 7, ":")],
        *[
            feed_observation(feed, "AA", 2020, value, waste=feed)
            for feed, value in (("b", "7.0"), ("c", 3))
        ],
        *[
            feed_observation(feed, "AA", 2021, value)
            for feed, value in (("a", 1), ("a", 5), ("b", "5.0"))
        ],
        *[
            feed_observation(feed, "BB", 2020, value, unit=None)
            for feed, value in (("a", None), ("b", 2))
        ],
        *[
            feed_observation(feed, "CC", 2020, value)
            for feed, value in ((None, 1), ("b", 2))
        ],
        *[feed_observation(feed, "DD", 2020, None) for feed in "ab"],
        *[
            feed_observation(str(n), geo, year, n)
            for n in (1, 2)
            for geo, year in ((None, 2020), ("AA", "x"))
        ],
    ]
    expected = [
        (
            "totals",
            "A",
            "RCY_REU",
            None,
            "PC",
            "AA",
            2020,
            3,
            ["a", "b", "c"],
            3.0,
            7.0,
            "a",
        ),
        (
            "totals",
            "A",
            "RCY_REU",
            None,
            None,
            "BB",
            2020,
            2,
            ["a", "b"],
            2.0,
            2.0,
            "b",
        ),
        ("totals", "A", "RCY_REU", None, "PC", "CC", 2020, 2, ["b"], 1.0, 2.0, "b"),
    ]
    assert_same_rows(lineage.feed_overlap(make_df(spark, FEED_SCHEMA, rows)), expected)
    assert_same_rows(lineage.feed_overlap(make_df(spark, FEED_SCHEMA)), [])


def test_only_keys_within_task_limit_are_colocated(spark, n_rows):
    def get_key_partitions(rows):
        return rows.select("key", spark_partition_id().alias("task")).distinct()

    key = when(col("id") % 5 > 0, col("id") % 100).alias("key")
    df = spark.range(n_rows, numPartitions=7).select(key)
    with joins.aggregated_within(
        df, ["key"], get_key_partitions, weight=2
    ) as key_partitions_df:
        key_partitions = key_partitions_df.collect()
    tasks_per_key = Counter(key for key, _ in key_partitions)
    assert tasks_per_key.pop(None) == 7
    # One of the other 80 keys shares the hot key's hash bucket, so it is also treated as skewed.
    assert Counter(tasks_per_key.values()) == {1: 79, 7: 1}
    assert len({task for _, task in key_partitions}) > n_rows / ROW_LIMIT


def write_single_pull(folder, n_records):
    """A landing folder with one pull of many small feeds."""
    bodies = [api_csv(*[(f"A{n}", 2020, 1)] * 10) for n in range(n_records // 10)]
    files = [{**landed_file(n, body), "feed": f"f{n}"} for n, body in enumerate(bodies)]
    return write_tables(
        folder, landed_files=[{**file, "pulled_at": day(1)} for file in files]
    )


def max_rows_written_per_task(folder):
    rows_per_task = Counter()
    for path in Path(folder).rglob("part-*.parquet"):
        rows_per_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    return max(rows_per_task.values())


def test_pull_of_many_small_files_is_archived_in_bounded_tasks(
    tmp_path, warehouse, n_rows
):
    bronze.ingest_pulls(
        write_single_pull(tmp_path / "in", n_rows), warehouse, day(10), uploads=False
    )
    assert warehouse.archive.read_as_of(day(2)).count() == n_rows
    assert max_rows_written_per_task(warehouse.archive.pulls_path) < 1.5 * ROW_LIMIT


def test_many_small_feeds_load_into_bronze_in_bounded_tasks(
    tmp_path, warehouse, n_rows
):
    bronze.ingest_pulls(
        write_single_pull(tmp_path / "in", n_rows), warehouse, day(10), uploads=False
    )
    assert warehouse.bronze[API, TOTALS].read().count() == n_rows
    assert max_rows_written_per_task(warehouse.bronze[API, TOTALS].path) <= ROW_LIMIT


def test_feeds_with_identical_large_bodies_are_split_across_tasks(
    tmp_path, warehouse, n_rows
):
    rows_per_file = ROW_LIMIT // 2
    bodies = [api_csv(*[("AA", 2020, "1" * 3000)] * rows_per_file)] * (
        n_rows // rows_per_file
    )
    bodies += [api_csv(), api_csv(("BB", 2020, 1))]
    files = [landed_file(n, body, feed=f"f{n}") for n, body in enumerate(bodies)]
    landing_dir = write_tables(tmp_path / "in", landed_files=files)
    bronze.ingest_api(landing_dir, warehouse, day(10), uploads=False)
    for df in (warehouse.archive.read(), warehouse.bronze[API, TOTALS].read()):
        assert_same_rows(df.groupBy("geo").count(), [("AA", n_rows), ("BB", 1)])
    for folder in (warehouse.archive.pulls_path, warehouse.bronze[API, TOTALS].path):
        assert max_rows_written_per_task(folder) <= ROW_LIMIT


def test_full_refresh_writes_records_in_bounded_tasks(
    spark, tmp_path, warehouse, n_rows
):
    landing_dir = write_single_pull(tmp_path / "in", n_rows)
    lookups = make_df(spark, "countries"), make_df(spark, "anomaly_notes")
    refresh.full_refresh(landing_dir, warehouse, day(10), *lookups, uploads=False)
    assert warehouse.gold.read().count() == n_rows // 10
    for folder in (warehouse.archive.pulls_path, warehouse.bronze[API, TOTALS].path):
        assert max_rows_written_per_task(folder) < 1.5 * ROW_LIMIT


def test_refresh_above_broadcast_limit_does_not_sort_file_contents(
    spark, tmp_path, warehouse, n_rows, settings, capsys
):
    settings(joins.BROADCAST_BYTES_SETTING, 1000)
    landing_dir = write_single_pull(tmp_path / "in", n_rows)
    bronze.ValidatedFiles(
        read_landing(spark, landing_dir, API, uploads=False)
    ).texts.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "Sort" not in plan

    lookups = make_df(spark, "countries"), make_df(spark, "anomaly_notes")
    refresh.full_refresh(landing_dir, warehouse, day(10), *lookups, uploads=False)
    assert warehouse.archive.read().count() == n_rows
    assert warehouse.extract.read().count() == n_rows // 10


def test_many_small_exports_load_into_bronze_in_bounded_tasks(
    tmp_path, warehouse, n_rows
):
    body = "\n".join([",".join(TOTALS.export_header)] * 11)
    files = [
        {**landed_file(n, body), "route": EXPORT, "feed": f"f{n}"}
        for n in range(n_rows // 10)
    ]
    bronze.load_exports(
        write_tables(tmp_path / "in", landed_files=files), warehouse, day(10)
    )
    assert warehouse.bronze[EXPORT, TOTALS].read().count() == n_rows
    assert max_rows_written_per_task(warehouse.bronze[EXPORT, TOTALS].path) <= ROW_LIMIT


def test_exports_near_row_limit_are_parsed_in_separate_tasks(spark, tmp_path, n_rows):
    rows_per_file = 3 * ROW_LIMIT // 4
    n_files = 10 * n_rows // ROW_LIMIT
    body = "\n".join([",".join(TOTALS.export_header)] * (rows_per_file + 1))
    files = [landed_file(n, body, feed=f"f{n}", route=EXPORT) for n in range(n_files)]
    landing_dir = write_tables(tmp_path / "in", landed_files=files)
    validated = bronze.ValidatedFiles(read_landing(spark, landing_dir, EXPORT))
    records_df = landed.parse_export_records(
        landed.repartition_texts(validated.texts, validated.current, "feed"), TOTALS
    )
    assert records_df.count() == rows_per_file * n_files
    assert largest_task(records_df) == rows_per_file


@pytest.mark.parametrize("route", [API, EXPORT])
def test_files_above_broadcast_limit_are_partitioned_into_bounded_tasks(
    spark, tmp_path, n_rows, settings, capsys, route
):
    settings(joins.BROADCAST_BYTES_SETTING, 1000)
    settings("spark.sql.adaptive.coalescePartitions.enabled", True)
    body = "\n".join([",".join(TOTALS.export_header)] * 3)
    files = [
        landed_file(n, body, feed=f"f{n}", route=route) for n in range(n_rows // 2)
    ]
    landing_dir = write_tables(tmp_path / "in", landed_files=files)
    texts_df = bronze.ValidatedFiles(
        read_landing(spark, landing_dir, route, uploads=False)
    ).texts
    assert_same_rows(
        texts_df.groupBy("body", "is_current").count(), [(body, True, len(files))]
    )
    assert 2 * largest_task(texts_df) < 1.5 * ROW_LIMIT
    texts_df.where("is_current AND dataset = 'totals'").explain()
    assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out


def test_lookup_join_with_explicit_task_count_salts_hot_key(spark, n_rows, settings):
    settings(joins.BROADCAST_BYTES_SETTING, 0)
    settings(joins.SALT_ROWS_SETTING, 1)
    settings("spark.sql.shuffle.partitions", 8)
    facts_df = spark.range(n_rows).withColumn("key", sign("id"))
    lookup_df = spark.range(2)
    lookup_df = lookup_df.select(sign("id").alias("key"))
    joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], "inner", n_tasks=64)
    assert joined_df.count() == n_rows
    assert joined_df.rdd.getNumPartitions() == 64
    assert largest_task(joined_df) < n_rows / 3


def test_large_landing_table_is_read_in_small_splits(spark, tmp_path):
    file = landed_file(1, Random(1).randbytes(3 * 2**20).hex())
    part = Path(
        write_tables(tmp_path / "one", landed_files=[file]), "landed_files.parquet"
    )
    table_dir = tmp_path / "in" / part.name
    n_parts = 20 * spark.sparkContext.defaultParallelism
    table_dir.mkdir(parents=True)
    for n in range(n_parts):
        (table_dir / f"{n}.parquet").hardlink_to(part)
    files_df = read_landing(spark, str(table_dir.parent)).whole
    assert files_df.count() == n_parts
    assert largest_task(files_df) * part.stat().st_size <= 16 * 2**20


def test_file_uploaded_in_blocks_is_archived_in_bounded_tasks(
    spark, tmp_path, warehouse, n_rows
):
    body = api_csv(*[(f"A{n}", 2020, 1) for n in range(n_rows)])
    file, blocks = uploaded(
        landed_file(1, body), range(0, len(body), 10 * len(body) // n_rows)
    )
    landing_dir = write_tables(tmp_path / "in", bulk_files=[file], bulk_blocks=blocks)
    validated = bronze.ValidatedFiles(read_landing(spark, landing_dir, API))
    warehouse.archive.store(validated.texts, validated.good)
    assert warehouse.archive.read().select("geo").distinct().count() == n_rows
    assert max_rows_written_per_task(warehouse.archive.pulls_path) < 1.5 * ROW_LIMIT


def test_identical_file_parts_are_archived_in_bounded_tasks(
    spark, tmp_path, warehouse, n_rows
):
    body = "geo\n" + "AAA\n" * n_rows
    file, blocks = uploaded(landed_file(1, body), range(0, len(body), ROW_LIMIT))
    landing_dir = write_tables(tmp_path / "in", bulk_files=[file], bulk_blocks=blocks)
    validated = bronze.ValidatedFiles(read_landing(spark, landing_dir, API))
    warehouse.archive.store(validated.texts, validated.good)
    assert_same_rows(warehouse.archive.read().groupBy("geo").count(), [("AAA", n_rows)])
    assert max_rows_written_per_task(warehouse.archive.pulls_path) <= ROW_LIMIT


def test_archive_above_broadcast_limit_is_read_without_sort(
    spark, tmp_path, warehouse, settings, capsys
):
    validated = bronze.ValidatedFiles(
        read_landing(spark, write_single_pull(tmp_path / "in", 200), API, uploads=False)
    )
    for _ in range(2):
        warehouse.archive.store(validated.texts, validated.good)
    settings(joins.BROADCAST_BYTES_SETTING, 1000)
    records_df = warehouse.archive.read()
    records_df.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert_same_rows(
        records_df.groupBy("geo").count(), [(f"A{n}", 10) for n in range(20)]
    )


def test_cutover_diff_runs_in_bounded_tasks(spark, n_rows, monkeypatch):
    row_diff, task_sizes = reconcile.row_diff, []

    def row_diff_spy(before, after):
        diff_df = row_diff(before, after)
        task_sizes.extend(map(largest_task, (before, after, diff_df)))
        return diff_df

    monkeypatch.setattr(reconcile, "row_diff", row_diff_spy)
    export_df = make_area_rows(
        spark, "detail_export", n_rows, observation("AA", 2020, 1)
    )
    api_df = make_area_rows(spark, "detail_api", n_rows, observation("AA", 2020, 2))
    diff_df = reconcile.cutover_diff(
        export_df, api_df, DETAIL, make_df(spark, "code_lists")
    )
    assert_same_rows(
        diff_df.groupBy("side").count(), [("after", n_rows), ("before", n_rows)]
    )
    assert max(task_sizes) < 1.5 * ROW_LIMIT
