"""The command line, from plain files in a landing folder to the dashboard's tables."""

import pyarrow.parquet as pq
import pytest

from scrapledger.cli import main
from scrapledger.datasets import API, DETAIL, TOTALS
from scrapledger.sources import landing
from scrapledger.streaming.alerts import AlertStream
from tests.builders import (
    make_arrow_table,
    code_xml,
    component_xml,
    day,
    list_xml,
    observation,
    pulled,
    structure_doc,
)
from tests.compare import assert_same_rows, to_sorted_rows

# Synthetic test data, although the country code is real.
OBSERVATIONS = [
    observation("EL", 2018, 90, waste="EXP"),
    observation("EL", 2019, 69.7, waste="EXP"),
]


def make_csv(header, columns):
    records = [[row.get(column) or "" for column in columns] for row in OBSERVATIONS]
    return "".join(",".join(record) + "\n" for record in [header, *records])


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


@pytest.fixture
def folder(tmp_path):
    root = tmp_path / "landing folder"
    for dataset in (TOTALS, DETAIL):
        api_dir = root / "api" / dataset.name
        export_dir = root / "export" / dataset.name
        write(
            api_dir / "all_20250801t000000.csv",
            make_csv(dataset.api_header, dataset.api_columns),
        )
        write(
            export_dir / "by hand.csv",
            make_csv(dataset.export_header, dataset.export_columns),
        )
    document = structure_doc(
        1, list_xml("UNIT", code_xml("PC")), component_xml("unit", "UNIT")
    )
    write(root / "structure" / "1_TOTALS.xml", document["body"])
    return root


@pytest.fixture
def run(spark):
    return lambda *args: main(list(map(str, args)))


def test_raw_file_metadata_is_parsed_from_paths(spark, folder):
    write(folder / "api/totals/a_b_20250802t120000_7.csv", "\N{BYTE ORDER MARK}geo\nÄ")
    write(folder / "api/totals/empty_20250803t000000.csv", "")
    write(folder / "api/totals/readme.txt", "not data")
    write(folder / "structure/EXTRA.xml", "")
    files = landing.read_landed_files(spark, str(folder), API).where("feed != 'all'")
    expected = [
        ("totals", "a_b", day(1.5), 7, "geo\nÄ"),
        ("totals", "empty", day(2), 0, ""),
    ]
    assert_same_rows(
        files.select("dataset", "feed", "pulled_at", "file_id", "body"), expected
    )
    docs = landing.read_structure_docs(spark, str(folder)).orderBy("doc_id")
    assert [row.dataflow for row in docs.collect()] == ["TOTALS", "EXTRA"]


def test_pipeline_jobs_run_individually(run, folder, warehouse):
    assert run("ingest-api", folder, warehouse.root, "--loaded-at", "2025-08-02") == 0
    assert run("load-exports", folder, warehouse.root) == 0
    assert run("load-code-lists", folder, warehouse.root, "--strict") == 0
    assert run("reconcile-loads", warehouse.root) == 0
    assert run("build-silver", warehouse.root, "--strict") == 0
    assert run("build-gold", warehouse.root, "--recycling-target", 95) == 0
    assert run("publish-extract", warehouse.root) == 0
    assert run("refresh-dashboard", warehouse.root, "--years", 2018, 2019) == 0

    assert (
        to_sorted_rows(warehouse.bronze[API, TOTALS].read().select("loaded_at"))
        == [(day(1),)] * 2
    )
    panel_df = (
        warehouse.panel("period_slice").read().select("country_name", "year", "status")
    )
    assert_same_rows(
        panel_df, [("Greece", 2018, "fail"), ("Greece", 2019, "documented")]
    )

    output_dir = folder.parent / "out"
    assert (
        run(
            "sql",
            warehouse.root,
            "SELECT year FROM gold_country_year",
            "--output",
            output_dir,
        )
        == 0
    )
    assert_same_rows(pq.read_table(output_dir), [(2018,), (2019,)])
    assert run("audit-warehouse", warehouse.root) == 1

    write(
        folder / "export/totals/again.csv",
        make_csv(TOTALS.export_header, TOTALS.export_columns),
    )
    assert run("load-exports", folder, warehouse.root) == 0
    assert run("reconcile-loads", warehouse.root, "--strict") == 1
    report = warehouse.audit("reconciliation").read()
    assert_same_rows(report.select("stage").distinct(), [("keys",)])
    assert (
        report.where("dataset = 'totals' and measure = 'export_repeats'").first().n == 2
    )


def test_invalid_file_fails_run_without_blocking_other_loads(
    run, folder, warehouse, tmp_path
):
    write(folder / "api/totals/all_20250901t000000.csv", "")
    assert run("full-refresh", folder, warehouse.root) == 1
    assert warehouse.extract.read().count() == 2
    assert warehouse.file_logs[API].read().where("status = 'blank'").count() == 1

    pulls_dir = tmp_path / "pulls"
    pulls_dir.mkdir()
    pull_table = make_arrow_table("totals_pulls", [pulled("EL", 2020, 101, on=9)])
    pq.write_table(pull_table, pulls_dir / "1.parquet")
    assert run("merge-pulls", pulls_dir, warehouse.root) == 0
    assert run("refresh-gold", pulls_dir, warehouse.root) == 0
    assert run("stream", "alerts", pulls_dir, warehouse.root) == 0
    assert to_sorted_rows(warehouse.merged_totals.read().select("obs_value")) == [
        ("101",)
    ]
    assert to_sorted_rows(warehouse.gold.read().select("year")) == [(2020,)]
    alerts = AlertStream(
        warehouse.spark, f"{warehouse.root}/streams/alerts", None, None
    ).result()
    assert to_sorted_rows(alerts.select("reason")) == [("ceiling",)]


def test_reloads_restores_and_compacts_warehouse(run, folder, warehouse, capsys):
    assert run("full-refresh", folder, warehouse.root) == 0
    write(folder / "api/totals/all_20250901t000000.csv", ",".join(TOTALS.api_header))
    assert run("keep-ingesting", folder, warehouse.root, "--runs", 1) == 0
    assert run("rebuild-gold", warehouse.root) == 0
    assert warehouse.extract.read().count() == 0
    assert run("restore", warehouse.root, "2025-08-31") == 0
    assert warehouse.extract.read().count() == 2

    output_dir = folder.parent / "out"
    assert (
        run(
            "sql",
            warehouse.root,
            "SELECT dataset FROM api_archive",
            "--output",
            output_dir,
        )
        == 0
    )
    assert_same_rows(pq.read_table(output_dir), [("detail",), ("totals",)] * 2)
    assert run("compact", warehouse.root) == run("list-superseded", warehouse.root) == 0
    assert warehouse.file_logs[API].folder_of(2) in capsys.readouterr().out.splitlines()
    assert warehouse.file_logs[API].read().count() == 3


def test_runs_query_by_name(run, small_data, tmp_path):
    assert (
        run("query", "available_periods", small_data, "--output", tmp_path / "out") == 0
    )
    assert pq.read_table(tmp_path / "out").column_names == [
        "year",
        "position",
        "is_default",
    ]
