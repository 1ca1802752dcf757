"""Tests for batch job reporting, validation, idempotency and recovery from interruptions.

All input files, including the deliberately malformed ones, are synthetic.
"""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scrapledger.datasets import API, EXPORT, TOTALS
from scrapledger.errors import DataQualityError
from scrapledger.operators import lineage
from scrapledger.operators.silver import typed_observations
from scrapledger.plans import (
    audit,
    bronze,
    dashboard,
    gold,
    incremental,
    refresh,
    silver,
)
from scrapledger.queries import dashboard_sql, revisions_sql, silver_sql
from scrapledger.queries import silver as silver_queries
from scrapledger.queries.layers import Layers
from scrapledger.sources.inputs import read_table
from scrapledger.sources.warehouse import Warehouse
from tests.builders import (
    LOAD_TIME,
    api_csv,
    make_arrow_table,
    code_xml,
    component_xml,
    country,
    day,
    make_df,
    landed_file,
    list_xml,
    observation,
    pulled,
    structure_doc,
    uploaded,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_rows
from tests.faults import stopped_while_writing


def make_unit_doc(label="Percent"):
    return structure_doc(
        1, list_xml("UNIT", code_xml("PC", label)), component_xml("unit", "UNIT")
    )


@pytest.fixture
def land(tmp_path_factory):
    def make_landing_dir(*files, docs=None):
        docs = [make_unit_doc()] if docs is None else docs
        landing_dir = tmp_path_factory.mktemp("landing")
        return write_tables(landing_dir, landed_files=files, structure_docs=docs)

    return make_landing_dir


def read_bronze_values(warehouse):
    return to_sorted_rows(
        warehouse.bronze[API, TOTALS].read().select("feed", "obs_value")
    )


def test_feed_keeps_latest_valid_file_across_ingest_runs(warehouse, land):
    def ingest(*files):
        return bronze.ingest_api(land(*files), warehouse, LOAD_TIME)

    feeds = ("east", "north", "south", "west")
    body = api_csv(("AA", 2020, 1))
    assert ingest(
        *[landed_file(n, body, on=5, feed=feed) for n, feed in enumerate(feeds)]
    ).passed
    report = ingest(
        landed_file(10, api_csv(("AA", 2020, 2)), on=6, feed="east"),
        landed_file(11, api_csv(("AA", 2020, 2)) + "cut,off", on=6, feed="north"),
        landed_file(12, api_csv(), on=7, feed="south"),
    )
    assert (report.passed, report.files_by_status) == (
        False,
        {"good": 2, "malformed": 1},
    )
    ingest(landed_file(13, api_csv(("AA", 2020, 3)), on=6, feed="south"))

    assert read_bronze_values(warehouse) == [
        ("east", "2"),
        ("north", "1"),
        ("west", "1"),
    ]
    assert warehouse.archive.read().count() == 6
    rejected = warehouse.file_logs[API].read().where("status != 'good'")
    assert to_sorted_rows(rejected.select("file_id", "status")) == [(11, "malformed")]


def test_ingest_is_idempotent_for_bronze_and_archive(warehouse, land):
    landing_dir = land(
        landed_file(1, api_csv(("AA", 2020, 1), ("AA", 2020, 1))), landed_file(2, "")
    )
    results = []
    for _ in range(2):
        report = bronze.ingest_api(landing_dir, warehouse, LOAD_TIME)
        archived_files = set(Path(warehouse.archive.pulls_path).rglob("*.parquet"))
        results.append((report, read_bronze_values(warehouse), archived_files))
    assert results[0] == results[1]


def test_loads_only_new_or_redelivered_files(warehouse, land):
    first, second = (
        landed_file(n, api_csv(("AA", 2020, n)), feed=f"feed{n}") for n in (1, 2)
    )
    bronze.ingest_api(land(first, second), warehouse, day(10))
    corrected = {**second, "body": api_csv(("AA", 2020, 9)), "landed_at": day(15)}
    bronze.ingest_api(land(first, corrected), warehouse, day(20))
    loaded = warehouse.bronze[API, TOTALS].read().select("obs_value", "loaded_at")
    assert_same_rows(loaded, [("1", day(10)), ("9", day(20))])
    assert_same_rows(warehouse.archive.read().select("obs_value"), [("1",), ("9",)])


def test_extra_columns_are_preserved_and_reported_as_drift(warehouse, land):
    bronze.ingest_api(
        land(landed_file(1, "REMARK,geo\r\nlate,AA")), warehouse, LOAD_TIME
    )
    row = warehouse.bronze[API, TOTALS].read().first()
    assert (row.geo, row.unit, row.extra_fields) == ("AA", None, {"REMARK": "late"})
    drift = warehouse.header_drift.read().where("baseline = 'api'").first()
    assert (drift.header_matches, drift.extra) == (False, ["REMARK"])


def test_interrupted_export_load_preserves_previous_table(warehouse, land):
    def land_export(file_id):
        body = "header\n" + ",".join([str(file_id)] * 19)
        return land(landed_file(file_id, body, route=EXPORT, http_status=None))

    table = warehouse.bronze[EXPORT, TOTALS]
    assert bronze.load_exports(land_export(1), warehouse, LOAD_TIME).passed
    with stopped_while_writing("totals_export"):
        bronze.load_exports(land_export(2), warehouse, LOAD_TIME)
    assert to_sorted_rows(table.read().select("geo")) == [("1",)]
    bronze.load_exports(land_export(2), warehouse, LOAD_TIME)
    assert to_sorted_rows(table.read().select("geo")) == [("2",)]
    assert not warehouse.bronze[API, TOTALS].exists()


def test_empty_load_does_not_overwrite_code_lists(spark, warehouse):
    def load(*docs, strict=False):
        docs = make_df(spark, "structure_docs", docs)
        return bronze.load_code_lists(docs, warehouse, LOAD_TIME, strict)

    stub_doc = structure_doc(2)
    empty_list_doc = structure_doc(3, component_xml("geo", "GEO"))
    assert load(make_unit_doc(), empty_list_doc, strict=True) == 0
    with pytest.raises(DataQualityError, match="no_components"):
        load(make_unit_doc("Other"), stub_doc, strict=True)
    assert load(stub_doc) == 2
    assert to_sorted_rows(warehouse.code_lists.read().select("label")) == [("Percent",)]


def test_redelivered_file_clears_feed_if_header_only_but_not_if_malformed(
    warehouse, land
):
    def ingest(*files):
        bronze.ingest_pulls(land(*files), warehouse, LOAD_TIME)
        return read_bronze_values(warehouse), to_sorted_rows(
            warehouse.archive.read().select("obs_value")
        )

    first, second = (
        landed_file(n, api_csv(("AA", 2020, n)), on=5, feed=f"feed{n}") for n in (1, 2)
    )
    ingest(first, second)
    redelivery = {"landed_at": day(9)}
    result = ingest(
        {**first, **redelivery, "body": api_csv()},
        {**second, **redelivery, "body": 'a\n"open'},
    )
    assert result == ([("feed2", "2")], [("2",)])
    older_file = landed_file(3, api_csv(("AA", 2020, 3)), on=4, feed="feed2")
    assert ingest(older_file) == ([("feed2", "2")], [("2",), ("3",)])


def test_upload_loads_once_complete_and_persists_across_runs(
    warehouse, tmp_path_factory
):
    def ingest(blocks, *landed_files):
        landing_dir = tmp_path_factory.mktemp("landing")
        write_tables(
            landing_dir,
            bulk_files=[file],
            bulk_blocks=blocks,
            landed_files=landed_files,
        )
        return bronze.ingest_pulls(
            str(landing_dir), warehouse, LOAD_TIME
        ).files_by_status

    file, blocks = uploaded(
        landed_file(1, 'OBS_VALUE,NOTE\n3,"a\n""b"""\n', on=5), [19, 21]
    )
    assert ingest(blocks[1:]) == {"fetch_failed": 1}
    assert ingest(blocks) == {"good": 1}
    assert ingest(blocks, landed_file(1, api_csv(("AA", 2020, 1)), on=5)) == {"good": 2}
    (row,) = warehouse.bronze[API, TOTALS].read().collect()
    assert (row.obs_value, row.extra_fields) == ("3", {"NOTE": 'a\n"b"'})
    assert (
        warehouse.archive.read().count() == warehouse.file_logs[API].read().count() == 2
    )


def test_fills_missing_lineage_without_overwriting(spark):
    with_lineage_df = lineage.fill_missing_lineage(
        make_df(spark, "geo string", [("AA",)]), "first", day(1)
    )
    assert_same_rows(
        lineage.fill_missing_lineage(with_lineage_df, "second", day(2)),
        [("AA", "first", day(1))],
    )


def test_silver_views_reflect_bronze_reload_across_sessions(
    spark, warehouse, land, capsys
):
    def read_silver_rows():
        return to_sorted_rows(
            other_session.sql(
                "SELECT country_name, obs_value, unit_label FROM silver_totals"
            )
        )

    other_session = spark.newSession()
    body = api_csv(("AA", 2020, 80), ("AA", "2020-Q1", 1), ("", 2020, 1))
    bronze.ingest_api(land(landed_file(1, body)), warehouse, LOAD_TIME)
    silver.build_silver(
        warehouse, make_df(spark, "countries", [country("AA", "Alder")])
    )
    assert read_silver_rows() == [("Alder", 80.0, "Percent")]
    assert to_sorted_rows(warehouse.quarantine.read().select("reason")) == [
        ("bad_period",),
        ("no_geo",),
    ]

    new_landing_dir = land(
        landed_file(2, api_csv(("AA", 2020, 90))), docs=[make_unit_doc("Per cent")]
    )
    bronze.ingest_api(new_landing_dir, warehouse, LOAD_TIME)
    assert read_silver_rows() == [("Alder", 90.0, "Per cent")]

    other_session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    other_session.table("silver_totals").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_catalog_views_match_silver_and_reflect_input_changes(
    spark, awkward_data, tmp_path
):
    data_dir = shutil.copytree(awkward_data, str(tmp_path / "data"))
    silver_queries.silver_build(spark, data_dir)
    for name in ("silver_totals", "silver_detail", "code_reference"):
        assert_matches_sql(
            spark.table(name), getattr(silver_sql, name.upper()), data_dir
        )
    write_tables(Path(data_dir), totals_api=[observation("AA", 2020, 1, unit="T")] * 3)
    assert spark.table("silver_totals").count() == 3


def test_audit_passes_valid_warehouse_and_reports_each_new_violation(
    spark, warehouse, land
):
    def run_audit(strict):
        reopened = Warehouse(
            spark.newSession(), warehouse.root, database="opened_later"
        )
        results = audit.audit_warehouse(reopened, strict).collect()
        return {(row.object_name, row.check_name): row[2:5] for row in results}

    code_lists = [
        list_xml(name, code_xml(code, label)) + component_xml(name, name)
        for name, code, label in [
            ("UNIT", "PC", "Percent"),
            ("WST_OPER", "RCY_REU", "Recycled"),
        ]
    ]
    lookups = make_df(spark, "countries", [country("AA")]), make_df(
        spark, "anomaly_notes"
    )
    valid_landing_dir = land(
        landed_file(1, api_csv(("AA", 2020, 80))), docs=[structure_doc(1, *code_lists)]
    )
    refresh.full_refresh(valid_landing_dir, warehouse, LOAD_TIME, *lookups)
    assert run_audit(strict=True)["gold_country_year", "unique_key"] == ("table", 1, 0)

    body = (
        api_csv(("AA", 2020, 80), ("ZZ", 2020, 80)) + "FLOW,,A,RCY_REU,PC,AA,2021,1,e,"
    )
    bronze.ingest_pulls(land(landed_file(2, body)), warehouse, LOAD_TIME)
    stored_codes = warehouse.code_lists.read()
    warehouse.code_lists.replace(
        stored_codes.union(stored_codes.replace("Percent", "Per cent"))
    )
    assert {
        key: result for key, result in run_audit(strict=False).items() if result[2]
    } == {
        ("code_reference", "unique_key"): ("view", 3, 1),
        ("silver_totals", "fan_out"): ("view", 6, 3),
        ("silver_totals", "labels"): ("view", 6, 2),
        ("silver_totals", "countries"): ("view", 6, 2),
    }
    with pytest.raises(DataQualityError, match="3 rows fail fan_out"):
        run_audit(strict=True)


@pytest.mark.parametrize(
    ("query", "problem"),
    [
        (silver_queries.silver_totals, "bad period"),
        (silver_queries.silver_detail, "bad period"),
        (silver_queries.typed_observations, "bad period"),
        (silver_queries.silver_build, "code_reference: 21 rows for 19 keys"),
    ],
)
def test_quality_violations_are_logged_and_raise_in_strict_mode(
    spark, awkward_data, caplog, query, problem
):
    query(spark, awkward_data)
    assert problem in caplog.text
    with pytest.raises(DataQualityError, match=problem):
        query(spark, awkward_data, strict=True)


def test_rejected_or_interrupted_build_preserves_previous_gold(
    spark, warehouse, small_data
):
    layers = Layers(spark, small_data)
    typed_df, countries, notes = layers.typed(TOTALS), *map(
        layers.table, ("countries", "anomaly_notes")
    )
    previous_rows = to_sorted_rows(
        gold.build_gold(warehouse, typed_df, countries, notes)
    )
    with pytest.raises(DataQualityError, match="anomaly_notes"):
        gold.build_gold(warehouse, typed_df, countries, notes.union(notes))
    with stopped_while_writing("gold/country_year"):
        gold.build_gold(warehouse, typed_df.where("year = 2020"), countries, notes)
    assert to_sorted_rows(warehouse.gold.read()) == previous_rows


def test_stored_dashboard_panels_match_reference_sql(spark, warehouse, small_data):
    gold.publish_extract(Layers(spark, small_data).gold(), warehouse.extract.path)
    with pytest.raises(ValueError, match="at least one year"):
        dashboard.refresh_dashboard(warehouse.extract.path, warehouse, years=[])
    assert not warehouse.panel("available_periods").exists()

    panel_summary = dashboard.refresh_dashboard(
        warehouse.extract.path, warehouse, map_years=[2021]
    )
    for (name,) in panel_summary.select("panel").collect():
        reference_sql = getattr(dashboard_sql, name.upper())
        assert_matches_sql(warehouse.panel(name).read(), reference_sql, small_data)


def test_full_refresh_recovers_from_interruption_at_every_stage(spark, warehouse, land):
    landing_dir = land(
        landed_file(1, api_csv(("AA", 2019, 60), ("AA", 2020, 80))),
        landed_file(2, api_csv(("AA", 2020, 90), ("", 2020, 1)), feed="overlapping"),
    )
    lookups = make_df(spark, "countries", [country("AA")]), make_df(
        spark, "anomaly_notes"
    )
    stages = (
        "archive/index",
        "totals_api",
        "api_files",
        "quarantine",
        "country_year",
        "/extract",
    )
    for stage in stages:
        with stopped_while_writing(stage):
            refresh.full_refresh(landing_dir, warehouse, LOAD_TIME, *lookups)
    assert refresh.full_refresh(landing_dir, warehouse, LOAD_TIME, *lookups).passed

    published = warehouse.extract.read().select(
        "year", "recycling_rate", "anomaly_type"
    )
    assert_same_rows(
        published, [(2019, 60.0, None), (2020, 90.0, "flagged_undiagnosed")]
    )
    assert warehouse.archive.read().count() == len(read_bronze_values(warehouse)) == 4


def test_merge_reports_action_counts_and_is_atomic_and_idempotent(spark, warehouse):
    def read_merged_rows():
        return to_sorted_rows(
            warehouse.merged_totals.read().select("geo", "time_period", "obs_value")
        )

    def merge(*rows):
        return incremental.merge_pulls(warehouse, make_df(spark, "totals_pulls", rows))

    keys = [("AA", None), ("AA", 2018), ("AA", 2019), ("BB", 2018)]
    seed_rows = [observation(geo, year, 1) for geo, year in keys]
    incremental.seed_merged_totals(warehouse, make_df(spark, "totals_api", seed_rows))
    initial_rows = read_merged_rows()
    pull = [
        pulled("AA", None, 1, on=5),
        pulled("AA", 2019, 2, on=5),
        pulled("AA", 2020, 3, on=5),
    ]
    with stopped_while_writing("totals_merged"):
        merge(*pull)
    assert read_merged_rows() == initial_rows

    assert merge(*pull) == {"inserted": 1, "updated": 1, "deleted": 1, "unchanged": 1}
    assert merge(*pull) == {"inserted": 0, "updated": 0, "deleted": 0, "unchanged": 3}
    assert not any(merge(pulled("AA", 2019, 7, on=4)).values())
    expected = [
        ("AA", None, "1"),
        ("AA", "2019", "2"),
        ("AA", "2020", "3"),
        ("BB", "2018", "1"),
    ]
    assert_same_rows(read_merged_rows(), expected)


def test_interrupted_gold_refresh_resumes_with_different_batch_boundaries(
    spark, warehouse, awkward_data
):
    layers = Layers(spark, awkward_data)
    inputs = list(map(layers.table, ("totals_pulls", "countries", "anomaly_notes")))
    warehouse.gold.replace(layers.gold())
    with stopped_while_writing("gold/country_year", skip=1):
        incremental.refresh_gold(warehouse, *inputs, n_batches=4)
    incremental.refresh_gold(warehouse, *inputs, n_batches=2)
    commit = warehouse.gold.pointer()
    result = incremental.refresh_gold(warehouse, *inputs)
    assert warehouse.gold.pointer() == commit
    assert_matches_sql(result, revisions_sql.GOLD_INCREMENTAL_REFRESH, awkward_data)


def test_gold_refresh_applies_late_rows_and_reprocesses_after_rebuild(
    spark, warehouse, tmp_path
):
    def run_refresh():
        pulls = read_table(spark, str(tmp_path / "*.parquet"), "totals_pulls")
        gold_df = incremental.refresh_gold(warehouse, pulls, *lookups)
        return to_sorted_rows(gold_df.select("year", "recycling_rate"))

    def rebuild_gold():
        totals = make_df(spark, "totals_api", [observation("AA", 2015, 70)])
        gold.build_gold(warehouse, typed_observations(totals, TOTALS), *lookups)

    def write_pulls(name, *rows):
        pq.write_table(
            make_arrow_table("totals_pulls", rows), tmp_path / f"{name}.parquet"
        )

    lookups = make_df(spark, "countries"), make_df(spark, "anomaly_notes")
    rebuild_gold()
    write_pulls("first", pulled("AA", 2020, 90, on=1, loaded=5))
    assert run_refresh() == [(2020, 90.0)]
    write_pulls(
        "late",
        pulled("AA", 2019, 89, on=1, loaded=5),
        pulled("AA", 2018, 88, on=1, loaded=2),
    )
    assert run_refresh() == [(2018, 88.0), (2019, 89.0), (2020, 90.0)]
    rebuild_gold()
    assert run_refresh() == [(2018, 88.0), (2019, 89.0), (2020, 90.0)]


def test_batch_writes_only_geos_whose_latest_pull_is_affected(spark, warehouse):
    def apply_batch(batch_id, *rows):
        lookups = make_df(spark, "countries"), make_df(spark, "anomaly_notes")
        incremental.apply_pulls(
            warehouse, make_df(spark, "totals_pulls", rows), batch_id, *lookups
        )
        return to_sorted_rows(
            warehouse.gold.read_batch(batch_id).select("geo", "year", "anomaly_type")
        )

    apply_batch(1, *[pulled(geo, 2020, 90, on=5) for geo in ("AA", "BB", "CC")])
    older_pull = pulled("AA", 2020, 10, on=4)
    late_row = pulled("BB", 2019, 60, on=5)
    expected = [("BB", 2019, None), ("BB", 2020, "flagged_undiagnosed")]
    assert apply_batch(2, older_pull, late_row) == apply_batch(3, late_row) == expected
    assert warehouse.gold.read().count() == 4
