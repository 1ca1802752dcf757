"""Warehouse lifecycle tests: reads during reloads, incremental loads and restores.

All input files, including the deliberately malformed ones, are synthetic.
"""

import os
import subprocess
import sys
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from scrapledger.datasets import API, API_FIELDS, DATASETS, TOTALS
from scrapledger.plans import bronze, recurring, refresh, retention, silver
from scrapledger.queries import codelists, gold, gold_sql, ingest, silver_sql
from scrapledger.session import shared_folder
from scrapledger.sources import catalog, folders
from scrapledger.sources.landing import WHOLE_FILE_BYTES_SETTING
from scrapledger.sources.warehouse import Warehouse
from tests import brute_force as plain
from tests.builders import (
    LOAD_TIME,
    api_csv,
    code_xml,
    component_xml,
    country,
    day,
    make_df,
    list_xml,
    read_rows,
    structure_doc,
    write_tables,
)
from tests.compare import assert_same_rows, to_sorted_rows, run_sql
from tests.faults import stopped_while_writing


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    (folder / "api/totals").mkdir(parents=True)
    (folder / "structure").mkdir()
    document = structure_doc(
        1, list_xml("UNIT", code_xml("PC")), component_xml("unit", "UNIT")
    )
    (folder / "structure/1_TOTALS.xml").write_text(document["body"])
    return str(folder)


def write_landing_file(landing, feed, pull_day, body):
    path = Path(landing, f"api/totals/{feed}_{day(pull_day):%Y%m%dt%H%M%S}.csv")
    path.write_text(body)
    return path


def run_full_refresh(landing, warehouse):
    spark = warehouse.spark
    lookups = make_df(spark, "countries", [country("AA")]), make_df(
        spark, "anomaly_notes"
    )
    refresh.full_refresh(landing, warehouse, LOAD_TIME, *lookups)


def list_parquet_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def bronze_tables(files):
    tables = {f"{dataset.name}_api": [] for dataset in DATASETS}
    for file in plain.current_files(files, API):
        for record in plain.parse_named_records(file):
            row = {column: record.get(name) for name, column in API_FIELDS.items()}
            tables[f"{file['dataset']}_api"] += [row] if row["geo"] else []
    return tables


@pytest.fixture(params=["small_data", "empty_data"])
def landed_data(request):
    return request.getfixturevalue(request.param)


def test_warehouse_reload(spark, landed_data, tmp_path):
    files = read_rows(landed_data, "landed_files")
    early_files = [
        file for file in files if file["landed_at"] < datetime(2025, 9, 1, tzinfo=UTC)
    ]
    lookups = {
        name: read_rows(landed_data, name) for name in ("countries", "anomaly_notes")
    }
    lookups["code_lists"] = (
        codelists.codelist_load(spark, landed_data).toArrow().to_pylist()
    )
    old_dir = write_tables(tmp_path / "old", **lookups, **bronze_tables(early_files))
    new_dir = write_tables(tmp_path / "new", **lookups, **bronze_tables(files))
    relations = [
        (
            "silver_totals",
            silver_sql.SILVER_TOTALS,
            "obs_value",
            (old_dir, new_dir, new_dir),
        ),
        (
            "silver_detail",
            silver_sql.SILVER_DETAIL,
            "obs_value_tonnes",
            (old_dir, new_dir, new_dir),
        ),
        (
            "gold_country_year",
            gold_sql.GOLD_COUNTRY_YEAR,
            "recycling_rate",
            (old_dir, old_dir, new_dir),
        ),
    ]
    expected = []
    for name, statement, value_col, data_dirs in relations:
        summary_sql = f"SELECT geo, count(*), max(year), sum({value_col}) FROM ({statement}) GROUP BY geo"
        for stage, folder in zip(
            ("before", "reloaded", "rebuilt"), data_dirs, strict=True
        ):
            expected += [
                (stage, name, *row)
                for row in to_sorted_rows(run_sql(summary_sql, folder))
            ]
    assert_same_rows(gold.warehouse_reload(spark, landed_data), expected)


def test_recurring_ingest(spark, landed_data):
    def count_rows(files):
        return sum(len(plain.parse_named_records(file)) for file in files)

    expected = []
    for dataset in ("totals", "detail"):
        landed, processed = read_rows(landed_data, "landed_files"), []
        landed = [
            file
            for file in landed
            if (file["route"], file["dataset"]) == (API, dataset)
        ]
        for run_no, cutoff in enumerate(ingest.DEFAULT_CUTOFFS, 1):
            available = [
                file for file in landed if not cutoff or file["landed_at"] < cutoff
            ]
            new, processed = [
                file for file in available if file not in processed
            ], available
            current = plain.current_files(available, API)
            to_load = [file for file in current if file in new]
            changes = (
                len(new),
                len(new) - len(plain.filter_good_files(new, API)),
                len(to_load),
            )
            row_counts = map(
                count_rows,
                (current, to_load, plain.filter_good_files(available, API), current),
            )
            expected.append((run_no, dataset, *changes, *row_counts))
    assert_same_rows(ingest.recurring_ingest(spark, landed_data), expected)


def test_archive_restore(spark, landed_data):
    as_of = datetime(2025, 9, 6, 2, 15, tzinfo=UTC)
    files = read_rows(landed_data, "landed_files")
    expected = [
        (file["dataset"], file["feed"], *map(record.get, API_FIELDS))
        + (file["source_uri"], LOAD_TIME + timedelta(days=1))
        for file in plain.current_files(
            [f for f in files if f["pulled_at"] <= as_of], API
        )
        for record in plain.parse_named_records(file)
    ]
    assert_same_rows(ingest.archive_restore(spark, landed_data), expected)


def test_reader_sees_loads_from_another_process(spark, landing, warehouse, monkeypatch):
    def read_values():
        value_cols = {
            "silver_totals": "obs_value",
            "gold_country_year": "recycling_rate",
        }
        return [
            reader.table(f"reading.{name}").first()[column]
            for name, column in value_cols.items()
        ]

    write_landing_file(landing, "north", 1, api_csv(("AA", 2020, 80)))
    run_full_refresh(landing, warehouse)
    reader = spark.newSession()
    silver.register_views(Warehouse(reader, warehouse.root, "reading"))
    for function_name in ("publish_view", "publish_table"):
        monkeypatch.delattr(catalog, function_name)

    write_landing_file(landing, "north", 2, api_csv(("AA", 2020, 90)))
    with stopped_while_writing("totals_api"):
        bronze.ingest_pulls(landing, warehouse, LOAD_TIME)
    assert read_values() == [80, 80]
    command = [
        sys.executable,
        "-m",
        "scrapledger",
        "ingest-pulls",
        landing,
        warehouse.root,
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
    assert read_values() == [90, 80]
    refresh.rebuild_gold(warehouse)
    assert read_values() == [90, 90]
    assert warehouse.extract.read().first().recycling_rate == 90


def test_incremental_load_reads_and_writes_only_the_new_file(
    landing, warehouse, settings
):
    def get_stored_row_counts():
        tables = (
            warehouse.bronze[API, TOTALS],
            warehouse.file_logs[API],
            warehouse.header_drift,
        )
        return [retention.count_stored_rows(table) for table in tables]

    for n in range(5):
        write_landing_file(landing, f"feed{n}", 1, api_csv(("AA", 2020, "1" * 1000)))
    bronze.ingest_pulls(landing, warehouse, day(10))
    files_before = list_parquet_files(warehouse.root)
    detail_dir = f"{warehouse.root}/bronze/detail_api"
    assert get_stored_row_counts() == [5, 5, 10]

    backdated_file = write_landing_file(
        landing, "feed2", 2, api_csv(("AA", 2020, 8), ("AA", 2021, 9))
    )
    os.utime(backdated_file, (1, 1))
    # Cap the file size so that rereading any of the earlier, larger files fails.
    settings("spark.sql.sources.binaryFile.maxLength", 500)
    report = bronze.ingest_pulls(landing, warehouse, day(11))
    assert report.changes[TOTALS] == (1, 0, 1)
    assert get_stored_row_counts() == [5 + 2, 5 + 1, 10 + 2]
    assert (
        list_parquet_files(detail_dir)
        < files_before
        < list_parquet_files(warehouse.root)
    )
    assert warehouse.bronze[API, TOTALS].read().count() == 6


def test_large_feed_is_written_by_multiple_tasks(landing, warehouse, settings):
    settings(WHOLE_FILE_BYTES_SETTING, 0)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    # Blocks are hash-partitioned, so each task needs several blocks to avoid skew.
    n_rows = 32_000
    write_landing_file(
        landing,
        "all",
        1,
        api_csv(*[(f"A{n}", 2020, "1" * 1000) for n in range(n_rows)]),
    )
    bronze.ingest_pulls(landing, warehouse, day(10))
    for df in (warehouse.bronze[API, TOTALS].read(), warehouse.archive.read()):
        assert tuple(df.selectExpr("count(*)", "count(DISTINCT geo)").first()) == (
            n_rows,
            n_rows,
        )
    for folder in (warehouse.bronze[API, TOTALS].path, warehouse.archive.pulls_path):
        assert (
            max(pq.read_metadata(path).num_rows for path in list_parquet_files(folder))
            < n_rows / 2
        )


def test_archive_compacts_small_files_into_one_per_pull(landing, warehouse, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    for n in range(12):
        write_landing_file(landing, f"feed{n}", 1 + n % 2, api_csv(("AA", 2020, n)))
    bronze.ingest_pulls(landing, warehouse, day(10))
    archive_files = list_parquet_files(warehouse.archive.pulls_path)
    assert [pq.read_metadata(path).num_rows for path in archive_files] == [6, 6]


def test_structure_documents_are_reparsed_only_after_a_change(
    landing, warehouse, monkeypatch
):
    parse_spy = Mock(wraps=bronze.parse_structures)
    monkeypatch.setattr(bronze, "parse_structures", parse_spy)

    def run_load(load_day):
        reopened = Warehouse(warehouse.spark, warehouse.root)
        docs = bronze.read_structure_docs(warehouse.spark, landing)
        n_errors = bronze.load_code_lists(docs, reopened, day(load_day))
        code_lists_df = reopened.code_lists.read().selectExpr(
            "code", "unix_seconds(loaded_at)"
        )
        [(code, loaded_at_seconds)] = code_lists_df.collect()
        assert loaded_at_seconds == day(load_day).timestamp()
        return code, n_errors, parse_spy.call_count

    Path(landing, "structure/2_STUB.xml").write_text("<stub/>")
    assert run_load(10) == run_load(11) == ("PC", 1, 1)
    doc_path = Path(landing, "structure/1_TOTALS.xml")
    doc_path.write_text(doc_path.read_text().replace("PC", "NR"))
    assert run_load(12) == run_load(13) == ("NR", 1, 2)
    warehouse.code_lists.replace(warehouse.code_lists.read().limit(0))
    assert run_load(14) == ("NR", 1, 3)


def test_interrupted_run_is_logged_and_cleaned_up_by_next_run(
    spark, landing, warehouse
):
    def list_checkpoint_entries():
        shared_folder(spark)
        return set(folders.entry_names(spark, spark.sparkContext.getCheckpointDir()))

    for feed in ("north", "south"):
        write_landing_file(landing, feed, 1, api_csv(("AA", 2020, 1)))
    entries_before = list_checkpoint_entries()
    recurring.run_ingest(landing, warehouse, day(10))
    write_landing_file(landing, "north", 2, api_csv(("AA", 2020, 2)))
    write_landing_file(landing, "south", 2, 'geo\n"open')
    with stopped_while_writing("totals_api"):
        recurring.run_ingest(landing, warehouse, day(11))
    assert warehouse.bronze[API, TOTALS].read().count() == 2
    assert not recurring.run_ingest(landing, warehouse, day(12)).passed

    runs_df = recurring.read_run_log(warehouse).where("dataset = 'totals'")
    assert to_sorted_rows(
        runs_df.select("run_no", *recurring.RUN_COUNTS, "passed", "error")
    ) == [
        (1, 2, 0, 2, 2, 2, 2, 2, True, None),
        (2, *[None] * 7, False, "OSError: stopped on purpose"),
        (3, 2, 1, 1, 2, 1, 3, 2, False, None),
    ]
    assert not any(map(retention.superseded, warehouse.stored_tables()))
    assert spark.read.parquet(f"{warehouse.code_lists.path}/rows").count() == 1
    assert list_checkpoint_entries() <= entries_before


def test_restart_resumes_ingest_and_reports_old_versions_without_deleting(
    spark, landing, warehouse
):
    write_landing_file(landing, "north", 1, api_csv(("AA", 2020, 1)))
    bronze.ingest_pulls(landing, warehouse, day(10))
    files_before = list_parquet_files(warehouse.root)
    reopened = Warehouse(spark, warehouse.root)
    write_landing_file(landing, "north", 2, api_csv(("AA", 2020, 2)))
    assert recurring.run_ingest(landing, reopened, day(11)).changes[TOTALS] == (1, 0, 1)
    assert files_before < list_parquet_files(warehouse.root)
    (folder,) = retention.vacuum_written_tables(reopened)
    assert_same_rows(spark.read.parquet(folder).select("obs_value"), [("1",)])


def test_restore_handles_interruption_and_missing_tables_and_is_reversible(
    spark, landing, warehouse
):
    def restore_and_read(as_of_day):
        refresh.restore(Warehouse(spark, warehouse.root), day(as_of_day), day(30))
        rates = [row.recycling_rate for row in warehouse.extract.read().collect()]
        return (
            Counter(row.obs_value for row in spark.table("silver_totals").collect()),
            rates,
        )

    write_landing_file(landing, "north", 1, api_csv(("AA", 2020, 70), ("AA", 2020, 70)))
    write_landing_file(landing, "north", 3, api_csv(("AA", 2020, 90)))
    write_landing_file(landing, "south", 1, "geo,REMARK\nBB,kept")
    write_landing_file(landing, "south", 2, "geo,REMARK")
    run_full_refresh(landing, warehouse)
    schema = warehouse.bronze[API, TOTALS].read().schema
    archive_files = list_parquet_files(f"{warehouse.root}/archive")
    for path in (landing, warehouse.bronze[API, TOTALS].path):
        os.rename(path, f"{path}-lost")

    with stopped_while_writing("country_year"):
        restore_and_read(1)
    assert restore_and_read(1) == ({70: 2}, [70])
    bronze_df = warehouse.bronze[API, TOTALS].read()
    south_df = bronze_df.where("feed = 'south'").select(
        "extra_fields.REMARK", "loaded_at"
    )
    assert (bronze_df.schema, to_sorted_rows(south_df)) == (schema, [("kept", day(30))])
    assert restore_and_read(99) == ({90: 1}, [90])
    assert warehouse.bronze[API, TOTALS].read().count() == 1
    assert list_parquet_files(f"{warehouse.root}/archive") == archive_files


def test_restore_raises_without_an_archive(warehouse):
    with pytest.raises(FileNotFoundError, match="no archive"):
        refresh.restore(warehouse, day(1), day(2))


def test_refresh_computes_counts_during_writes(
    spark, landing, warehouse, caplog, monkeypatch
):
    write_landing_file(
        landing,
        "north",
        1,
        api_csv(("AA", 2020, 80), ("AA", "2020-Q1", 1), ("", 2020, 1)),
    )
    write_landing_file(landing, "south", 1, " ")
    Path(landing, "structure/2_STUB.xml").write_text(structure_doc(2)["body"])
    for action in ("collect", "count"):
        monkeypatch.setattr(type(spark.range(0)), action, None)
    run_full_refresh(landing, warehouse)
    assert sorted(caplog.messages) == [
        "api: 1 files are blank",
        "error: 1 x no_components",
        "totals: 2 rows have a bad period or no area",
    ]
