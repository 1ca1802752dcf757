"""Tests for versioned tables, the pull archive and the CSV extract."""

import csv
import json
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import assert_true, col, lit

from scrapledger.operators import joins, landed
from scrapledger.operators.gold import GOLD_TYPES
from scrapledger.plans import retention
from scrapledger.sources import catalog, folders
from scrapledger.sources.tables import GroupedTable, Table
from tests.awkward import EDGE_CASE_TEXTS
from tests.builders import api_csv, day, make_df, landed_file
from tests.compare import assert_same_rows, to_sorted_rows
from tests.faults import stopped_while_writing

GOLD_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in GOLD_TYPES.items())


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, "geo string, n bigint", pairs)


def test_reading_unwritten_table_raises_unless_schema_is_given(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "t")).read()
    assert Table(spark, str(tmp_path / "t"), "a string").read().collect() == []


def test_failed_write_preserves_existing_rows(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            spark.range(100).where(assert_true(col("id") < 99, "bad row").isNull())
        )
    assert_same_rows(Table(spark, str(tmp_path)).read(), [("a", 1)])
    assert_same_rows(
        table.replace(table.read().withColumn("more", lit(2))), [("a", 1, 2)]
    )


def test_replace_preserves_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("keep")
    for n in range(2):
        Table(spark, str(tmp_path)).replace(rows(("a", n)))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_batch_append_is_idempotent_after_interrupted_write(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    table.append(rows(("a", 1)), 0)
    with stopped_while_writing("rows"):
        table.append(rows(("b", 2)), 1)
    for _ in range(2):
        table.append(rows(("b", 2)), 1)
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_replace_groups_upserts_and_deletes_by_key(spark, tmp_path, rows):
    table = GroupedTable(spark, str(tmp_path), ["geo"])
    rng = Random(3)
    expected = {geo: [0, 0] for geo in "abcde"}
    table.replace(rows(*[(geo, n) for geo, values in expected.items() for n in values]))
    for batch_id in range(1, 8):
        updates = {
            geo: [batch_id] * rng.randrange(3) for geo in rng.sample("abcdefg", 3)
        }
        updates_df = rows(
            *[(geo, n) for geo, values in updates.items() for n in values]
        )
        table.replace_groups(
            updates_df, batch_id, groups=rows(*[(geo, 0) for geo in updates])
        )
        expected |= updates
        assert_same_rows(
            table.read(), [(geo, n) for geo, values in expected.items() for n in values]
        )
        assert_same_rows(table.read_batch(batch_id), updates_df)
        assert_same_rows(spark.sql(table.as_sql()), table.read())
    table.replace_groups(rows(("a", 99)), batch=1)
    assert GroupedTable(spark, str(tmp_path), ["geo"]).read().where("n = 99").isEmpty()


@pytest.fixture
def in_four_partitions(spark, tmp_path, settings, rows):
    settings("spark.sql.shuffle.partitions", 4)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    table = GroupedTable(spark, str(tmp_path), ["geo"])
    assert (
        len(table.replace(rows(*[(f"g{n}", n) for n in range(40)])).inputFiles()) == 4
    )
    return table


def test_replace_groups_writes_only_batch_rows(in_four_partitions, rows):
    table = in_four_partitions
    files_before = set(table.read().inputFiles())
    table.replace_groups(rows(("g1", 99)), batch=1)
    assert files_before < set(table.read().inputFiles())
    assert (table.read().count(), retention.count_stored_rows(table)) == (40, 41)


@pytest.mark.parametrize(
    ("limit", "pushed"), [(2, "In(geo"), (1, "LessThanOrEqual(geo,g3)")]
)
def test_read_groups_pushes_down_key_filter(
    in_four_partitions, rows, capsys, monkeypatch, limit, pushed
):
    monkeypatch.setattr(joins, "_MAX_NAMED_VALUES", limit)
    result_df = in_four_partitions.read_groups(rows(("g1", 0), ("g3", 0)))
    result_df.explain("formatted")
    assert pushed in capsys.readouterr().out
    assert_same_rows(result_df, [("g1", 1), ("g3", 3)])


def test_purging_replaced_group_rewrites_only_its_partition(in_four_partitions, rows):
    table = in_four_partitions
    files_before = set(table.read().inputFiles())
    table.replace_groups(rows(), groups=rows(("g1", 0)))
    assert retention.free_replaced_rows(table) == []
    assert len(files_before & set(table.read().inputFiles())) == 3
    assert retention.count_stored_rows(table) == 39
    assert_same_rows(table.read(), [(f"g{n}", n) for n in range(40) if n != 1])


def test_compaction_preserves_rows_and_committed_batch_ids(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    for batch_id in range(3):
        table.append(rows(("a", batch_id)), batch_id)
    table.compact()
    table.append(rows(("a", 99)), 2)
    assert len(table.pointer().versions) == 1
    assert_same_rows(table.read(), [("a", batch_id) for batch_id in range(3)])
    assert retention.superseded(table) == [table.folder_of(1), table.folder_of(2)]
    retention.free_replaced_rows(table)
    assert_same_rows(table.read_batch(2), [("a", 2)])


def test_append_after_many_commits_avoids_directory_listing(
    spark, tmp_path, rows, monkeypatch
):
    Table(spark, str(tmp_path)).replace(rows(("a", 0)))
    first_pointer = json.loads((tmp_path / "pointers/00000001.json").read_text())
    for version in range(2, 5001):
        pointer = {**first_pointer, "number": version, "base": version}
        (tmp_path / f"pointers/{version:08d}.json").write_text(json.dumps(pointer))
    monkeypatch.setattr(folders, "exists", Mock(wraps=folders.exists))
    monkeypatch.delattr(folders, "entry_names")

    table = Table(spark, str(tmp_path))
    table.append(rows(("b", 1)), "late")
    assert folders.exists.call_count < 50
    assert (table.pointer().number, table.read().count()) == (5001, 2)


def test_retention_reports_but_keeps_folders_from_other_writers(spark, tmp_path, rows):
    Table(spark, str(tmp_path)).replace(rows(("theirs", 1)))
    table = Table(spark, str(tmp_path))
    for n in (2, 3):
        table.replace(rows(("ours", n)))
    with stopped_while_writing("rows"):
        table.replace(rows())
    assert retention.free_replaced_rows(table) == [table.folder_of(1)]
    assert [n for n in range(1, 5) if Path(table.folder_of(n)).exists()] == [1, 3]


def test_published_table_reflects_writes_from_other_instances(spark, tmp_path, rows):
    def open_table():
        return GroupedTable(spark, str(tmp_path / "a folder"), ["geo"])

    open_table().replace(rows())
    catalog.publish_table(spark, "a_table", open_table().as_sql(), open_table().path)
    catalog.publish_view(spark, "sums", "SELECT sum(n) AS total FROM a_table")
    assert [catalog.get_table_type(spark, name) for name in ("a_table", "sums")] == [
        "table",
        "view",
    ]
    assert_same_rows(spark.table("sums"), [(None,)])
    open_table().replace_groups(rows(*[(geo, 1) for geo in "abcdef"]))
    with stopped_while_writing("rows"):
        open_table().replace(rows())
    assert_same_rows(spark.table("sums"), [(6,)])
    open_table().replace_groups(rows(("a", 2), ("a", 2)))
    assert_same_rows(spark.table("sums"), [(9,)])
    open_table().replace(rows(("b", 4)))
    assert_same_rows(spark.table("sums"), [(4,)])


@pytest.mark.parametrize("grouped", [False, True])
def test_published_table_reflects_schema_changes(spark, tmp_path, grouped):
    table = (
        GroupedTable(spark, str(tmp_path), ["geo"])
        if grouped
        else Table(spark, str(tmp_path))
    )
    table.replace(make_df(spark, "geo string, n int", [("a", 1)]))
    catalog.publish_table(spark, "changing", table.as_sql(), table.path)
    reader_session = spark.newSession()
    for schema, row in (
        ("geo string, n bigint, region string", ("b", 2**40, "north")),
        ("n string, geo string", ("many", "c")),
    ):
        written_df = table.replace(make_df(spark, schema, [row]))
        assert reader_session.table("changing").dtypes == written_df.dtypes
        assert_same_rows(reader_session.table("changing"), [row])


@pytest.mark.parametrize("by_name", [False, True])
def test_excluding_few_replaced_groups_does_not_shuffle_large_table(
    spark, tmp_path, rows, settings, capsys, by_name
):
    table = GroupedTable(spark, str(tmp_path), ["geo"])
    table.replace(
        spark.range(60_000).selectExpr("string(id % 3) AS geo", "xxhash64(id) AS n")
    )
    table.replace_groups(rows(("0", 7)))
    # The table exceeds this broadcast threshold, while the replaced group keys are well below it.
    settings("spark.sql.autoBroadcastJoinThreshold", 50_000)
    current_df = spark.sql(table.as_sql()) if by_name else table.read()
    current_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert current_df.count() == 40_001


def test_table_sql_lists_pointers_before_data_files(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND.*pointers"):
        spark.sql(GroupedTable(spark, str(tmp_path), ["geo"]).as_sql())


def test_extract_round_trips_edge_case_values(spark, warehouse):
    texts = [*EDGE_CASE_TEXTS, "#1", "null", " ", "\r", 'x\\"y', "\\N", "\n\n"]
    rates = [0.1 + 0.2, 1e7, 5e-324, 1.7976931348623157e308, -0.5, None]
    records = [
        {"geo": text, "year": year, "recycling_rate": rate, "anomaly_note": text}
        | {"vehicle_count": 2**62, "is_member": [True, False, None][year % 3]}
        for text in texts
        for year, rate in enumerate(rates)
    ]
    gold_df = make_df(spark, GOLD_SCHEMA, records)
    warehouse.extract.replace(gold_df)
    extract_df = warehouse.extract.replace(gold_df.withColumn("country_name", lit("")))
    assert extract_df.dtypes == list(GOLD_TYPES.items())
    assert to_sorted_rows(extract_df) == to_sorted_rows(gold_df)


def test_extract_is_globally_sorted_with_header_in_each_file(
    spark, warehouse, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    geos = (
        "b",
        "B",
        "é",
        "a",
        "\N{AUTOMOBILE}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    )
    keys = [(geo, year) for geo in geos for year in range(30, 0, -1)]
    warehouse.extract.replace(
        make_df(spark, GOLD_SCHEMA, [{"geo": g, "year": y} for g, y in keys])
    )
    files = sorted(Path(warehouse.extract.path).rglob("*.csv"))
    assert len(files) > 1
    actual_keys = []
    for file in files:
        header, *records = csv.reader(file.read_text("utf-8").splitlines())
        assert header == list(GOLD_TYPES)
        actual_keys += [(record[0], int(record[5])) for record in records]
    assert actual_keys == sorted(keys)


def archive_files(warehouse, *files):
    files = landed.as_single_part_files(make_df(warehouse.spark, "landed_files", files))
    warehouse.archive.store(files, landed.get_file_status(files))


def listed(df):
    return [path for path in df.inputFiles() if "/pulls/" in path]


def test_archive_upserts_by_file(warehouse):
    first, second = (landed_file(n, api_csv(("AA", 2020, n)), on=n) for n in (1, 2))
    archive_files(warehouse, first, second)
    original_paths = listed(warehouse.archive.read_pull("totals", "20250803t000000"))

    late_file = landed_file(3, api_csv(("BB", 2020, 3)), on=1, feed="south")
    with stopped_while_writing("archive/index"):
        archive_files(warehouse, late_file)
    assert warehouse.archive.read().count() == 2
    archive_files(warehouse, late_file)
    archive_files(warehouse, {**first, "body": api_csv(("AA", 2020, 9))})

    expected = [
        ("20250802t000000", "9"),
        ("20250802t000000", "3"),
        ("20250803t000000", "2"),
    ]
    assert_same_rows(
        warehouse.archive.read().select("pull_stamp", "obs_value"), expected
    )
    by_pull_df = warehouse.archive.read_pull("totals", "20250803t000000")
    by_file_df = warehouse.archive.read(
        of_files=make_df(warehouse.spark, "landed_files", [second])
    )
    assert listed(by_pull_df) == listed(by_file_df) == original_paths
    assert all(
        "dataset=totals/pull_stamp=20250803t000000" in path for path in original_paths
    )
    with pytest.raises(FileNotFoundError):
        warehouse.archive.read_pull("detail", "20250803t000000")


def test_archiving_pull_does_not_rewrite_other_files_or_index_entries(warehouse):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(warehouse.root).rglob("*.parquet")
        }

    archive_files(
        warehouse, *[landed_file(n, api_csv(("AA", 2020, n)), on=n) for n in range(3)]
    )
    mtimes_before = get_file_mtimes()
    archive_files(
        warehouse, landed_file(9, api_csv(("BB", 2020, 9)), on=1, feed="south")
    )
    assert mtimes_before.items() < get_file_mtimes().items()
    assert retention.count_stored_rows(warehouse.archive.index) == 4
    assert warehouse.spark.read.parquet(warehouse.archive.pulls_path).count() == 4


def test_reading_over_1000_pulls_lists_only_matching_files(warehouse, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.sources.parallelPartitionDiscovery.parallelism", 8)
    files = [
        landed_file(n, api_csv(("AA", 2020, n)), on=n, feed=f"f{n}")
        for n in range(1003)
    ]
    archive_files(warehouse, *files)
    records_df = warehouse.archive.read_as_of(day(1000))
    assert len(listed(records_df)) == records_df.count() == 1001


def test_published_archive_supports_partition_pruning(spark, warehouse):
    for value in (1, 2):
        files = [landed_file(n, api_csv(("AA", 2020, value)), on=n) for n in range(3)]
        archive_files(warehouse, *files)
    warehouse.archive.publish("pulls")
    assert_same_rows(spark.table("pulls"), warehouse.archive.read())
    for path in Path(warehouse.archive.pulls_path).glob("*/*20250803*/*/*.parquet"):
        # Deliberately corrupt the file so that any query that opens it fails.
        path.write_text("torn")
    result_df = spark.sql("SELECT obs_value FROM pulls WHERE pull_stamp < '20250803'")
    assert_same_rows(result_df, [("2",)] * 2)
