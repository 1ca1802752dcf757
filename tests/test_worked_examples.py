"""Test queries on small synthetic datasets against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import NamedTuple

import pytest

from scrapledger.queries.catalog import all_queries
from tests.builders import country, day, observation, pulled, write_tables
from tests.compare import assert_same_rows


class Example(NamedTuple):
    """Input tables and the expected rows for selected columns of a query result."""

    tables: dict[str, list]
    columns: str
    rows: list[tuple]
    where: str = "true"


def rates(geo, rates_by_year, operation="RCY_REU"):
    return [
        observation(geo, year, rate, operation) for year, rate in rates_by_year.items()
    ]


def tonnes(waste, operation, value, geo="AA", year=2020, **overrides):
    return observation(geo, year, value, operation, "T", waste=waste, **overrides)


def label(codelist_id, code, text):
    return (codelist_id, "component", code, text, day(0))


# Alder's rate drops in 2018 and recovers in 2019; Birch's exceeds 100 in 2021.
# UNION is a published aggregate.
PANEL_TABLES = {
    "countries": [
        country("AA", "Alder", iso_code="XA"),
        country("BB", "Birch"),
        country("UNION", "Union", iso_code=None, is_member=None, is_aggregate=True),
    ],
    "totals_api": [
        *rates("AA", {2015: 84, 2016: 85, 2017: 86, 2018: 60, 2019: 84.25, 2021: 90}),
        *rates("AA", {2021: 94}, "RCV_REU"),
        *rates("BB", {2020: 95, 2021: 103}),
        *rates("UNION", {2019: 88.1, 2021: 89}),
        *rates("UNION", {2021: 93}, "RCV_REU"),
    ],
    "anomaly_notes": [
        ("XA", 2018, "Held back."),
        ("XA", 2020, "No figures."),
        ("AA", 2019, "Wrong code."),
        ("BB", 2020, "A calm year."),
    ],
    "quoted_figures": [
        (1, "AA", 2021, "recycling_rate", 90.0),
        (2, "AA", 2021, "recycling_rate", 94.0),
        (3, "AA", 2019, "recycling_rate", 88.1),
        (4, "AA", 2019, "recycling_rate", 85.0),
        (5, "AA", 2020, "recycling_rate", 85.0),
    ],
}

# The 2019 value is revised and then reverted; the 2020 row is deleted and then reinserted.
# The last pull arrives late, in September.
PULL_TABLES = {
    "totals_api": [
        *rates("AA", {2018: 70, 2019: 80, 2020: 90}),
        *rates("BB", {2020: 50}),
    ],
    "totals_export": rates("AA", {2019: 60}),
    "totals_pulls": [
        pulled("AA", 2019, 60, on=1),
        pulled("AA", 2020, 90, on=1),
        pulled("AA", 2020, 90, on=1, loaded=2),
        pulled("AA", 2019, 81, on=2),
        pulled("AA", 2019, 60, on=3, loaded=40),
        pulled("AA", 2020, 90, on=3, loaded=40),
        pulled("CC", "2020-Q1", ":", on=1.5),
    ],
}

LABELS = {"waste_management_operations": "Arisen", "unit_of_measure": "Tonne"}
VERSION_FIELDS = {"dataflow": "V1", "last_update": "02/03/25 04:05:06"}
LOAD_TABLES = {
    "countries": [country("AA", "Alder")],
    "code_lists": [label("WST_OPER", "GEN", "Arisen"), label("UNIT", "T", "Tonne")],
    "detail_export": [
        tonnes("W1", "GEN", "5", **LABELS, structure_id="V1"),
        tonnes("W2", "GEN", "7", **LABELS, waste_label="Glass", structure_id="V2"),
    ],
    "detail_api": [
        tonnes("W1", "GEN", "5.0", **VERSION_FIELDS),
        tonnes("W1", "GEN", "5", **VERSION_FIELDS),
        tonnes("EXP", "GEN", " ", geo=" aa", obs_flag="p", **VERSION_FIELDS),
    ],
}

TONNAGE_TABLES = {
    "countries": [country("AA", "Alder")],
    "totals_api": [
        observation("AA", 2020, 90),
        tonnes(None, "RCY_REU", 89_400),
        *(
            tonnes(None, "GEN", t, year=y)
            for y, t in {2018: 90, 2019: 1.1e5, 2020: 1e5}.items()
        ),
        *(observation("AA", year, 100_000, "GEN", "NR") for year in (2018, 2019, 2020)),
    ],
    "detail_api": [
        tonnes("TOTAL", "GEN", 99_436),
        tonnes("EXP", "GEN", 24_859),
        tonnes("EXP", "DSP", 215),
        tonnes("EXP", "RCV", 24_644),
        tonnes("EXP", "RCY", 20_000),
        *(
            tonnes(code, "DSP", t)
            for code, t in {"W1": 10, "W2": 30, "W3": 30, "W4": 10}.items()
        ),
    ],
    "detail_nested": [tonnes("TOTAL", "DSP", 257), tonnes("W1", "DSP", 9)],
    "waste_tree": [
        ("TOTAL", None),
        ("EXP", "TOTAL"),
        ("M", "TOTAL"),
        ("W1", "M"),
        ("W2", "M"),
    ],
}

EXAMPLES = {
    "available_periods": Example(
        PANEL_TABLES,
        "year position is_default",
        [(2021, 1, True), (2020, 2, False)],
        "year > 2019",
    ),
    "latest_period_slice": Example(
        PANEL_TABLES,
        "iso_code year recycling_rate",
        [("XA", 2021, 90.0), ("BB", 2021, 103.0)],
    ),
    "aggregate_trend": Example(
        PANEL_TABLES,
        "year position recycling_rate recovery_rate recovery_target",
        [(2019, 1, 88.1, None, 95.0), (2021, 2, 89.0, 93.0, 95.0)],
    ),
    "documented_report": Example(
        PANEL_TABLES,
        "position year recycling_text recovery_text anomaly_note",
        [
            (1, 2018, "60.0%", "n/a", "Held back."),
            (2, 2020, "95.0%", "n/a", "A calm year."),
        ],
    ),
    "undiagnosed_report": Example(
        PANEL_TABLES,
        "position geo year recycling_text",
        [(1, "AA", 2019, "84.2%"), (2, "BB", 2021, "103.0%")],
    ),
    "claim_check": Example(
        PANEL_TABLES,
        "claim_id actual_value holds",
        [
            (1, 90.0, True),
            (2, 90.0, False),
            (3, 84.25, False),
            (4, 84.25, False),
            (5, None, None),
        ],
    ),
    "claim_source_search": Example(
        PANEL_TABLES,
        "claim_id other_year is_other_rate n_aggregates aggregate_geo",
        [
            (2, None, True, 0, None),
            (3, None, False, 1, "UNION"),
            (4, 2016, False, 0, None),
        ],
    ),
    "note_audit": Example(
        PANEL_TABLES,
        "iso_code ref_year finding",
        [
            ("XA", 2018, "confirmed"),
            ("XA", 2020, "no_data"),
            ("AA", 2019, "unknown_country"),
            ("BB", 2020, "rule_silent"),
        ],
    ),
    "compliance_streaks": Example(
        PANEL_TABLES,
        "first_year n_years status highest_rate is_latest",
        [
            (2015, 1, "fail", 84.0, False),
            (2016, 2, "pass", 86.0, False),
            (2018, 1, "documented", 60.0, False),
            (2019, 1, "undiagnosed", 84.25, False),
            (2021, 1, "pass", 90.0, True),
        ],
        "geo = 'AA'",
    ),
    "target_sensitivity": Example(
        PANEL_TABLES,
        "recovery_target n_met n_missed n_unknown",
        [(85, 1, 0, 1), (90, 1, 0, 1), (95, 0, 1, 1), (100, 0, 1, 1)],
        "year = 2021 AND recycling_target = 90",
    ),
    "anomaly_threshold_sweep": Example(
        PANEL_TABLES,
        "rate_ceiling n_flagged n_caught n_missed recall",
        [(100, 2, 1, 1, 0.5), (105, 1, 1, 1, 0.5), (110, 1, 1, 1, 0.5)],
        "swing_limit = 25",
    ),
    "rate_trend": Example(
        PANEL_TABLES, "geo n_years slope rate_2030", [("AA", 4, 1.0, 99.0)]
    ),
    "revision_history": Example(
        PULL_TABLES,
        "time_period version_no obs_value valid_from valid_to",
        [
            ("2019", 1, "60", day(1), day(2)),
            ("2019", 2, "81", day(2), day(3)),
            ("2019", 3, "60", day(3), None),
            ("2020", 1, "90", day(1), day(2)),
            ("2020", 2, "90", day(3), None),
            ("2020-Q1", 1, ":", day(1.5), None),
        ],
    ),
    "snapshot_diff": Example(
        PULL_TABLES,
        "side time_period obs_value",
        [("before", "2019", "81"), ("after", "2019", "60"), ("after", "2020", "90")],
    ),
    "gold_as_of": Example(
        PULL_TABLES, "geo year recycling_rate", [("AA", 2019, 81.0), ("BB", 2020, 50.0)]
    ),
    "revision_impact": Example(
        PULL_TABLES,
        "year change new_recycling_rate old_status new_status",
        [
            (2018, "removed", None, "fail", None),
            (2019, "revised", 60.0, "fail", "fail"),
            (2020, "revised", 90.0, "pass", "undiagnosed"),
        ],
    ),
    "stream_load_monitor": Example(
        PULL_TABLES,
        "n_rows n_pulls n_late n_bad_period n_no_number last_loaded_at",
        [(4, 2, 0, 1, 1, day(2)), (1, 1, 0, 0, 0, day(2)), (2, 1, 2, 0, 0, day(40))],
    ),
    "stream_reconcile": Example(
        PULL_TABLES,
        "pulled_at n_new n_same n_changed",
        [(day(1), 2, 1, 0), (day(1.5), 1, 0, 0), (day(2), 0, 0, 1), (day(3), 1, 1, 0)],
    ),
    "keyed_align": Example(
        LOAD_TABLES,
        "waste presence export_value api_value",
        [
            ("W1", "both", "5", "5"),
            ("W1", "both", "5", "5.0"),
            ("W2", "only_export", "7", None),
            ("EXP", "only_api", None, " "),
        ],
    ),
    "reconcile_by_country": Example(
        LOAD_TABLES,
        "geo only_export only_api n_matched value_diff numeric_diff total_diff",
        [("AA", 1, 0, 2, 1, 0, 2), (" aa", 0, 1, 0, 0, 0, 1)],
    ),
    "cutover_diff": Example(
        LOAD_TABLES,
        "side waste_code waste_label obs_value_tonnes",
        [("before", "W2", "Glass", 7.0), ("after", "EXP", None, None)],
    ),
    "vintage_check": Example(
        LOAD_TABLES,
        "structure_id updated_at same_dataflow",
        [("V1", datetime(2025, 3, 2, 4, 5, 6, tzinfo=UTC), True), ("V2", None, False)],
    ),
    "duplicate_keys": Example(
        LOAD_TABLES,
        "table_name waste n_rows n_variants is_conflict",
        [("detail_api", "W1", 2, 2, True)],
    ),
    "row_count_parity": Example(
        LOAD_TABLES,
        "check_name n_left n_right same",
        [("detail_loads", 2, 3, False), ("detail_silver", 3, 3, True)],
        "n_left > 0",
    ),
    "null_profile": Example(
        LOAD_TABLES,
        "column_name n_null n_blank all_null",
        [
            ("obs_value", 0, 1, False),
            ("obs_flag", 2, 0, False),
            ("conf_status", 3, 0, True),
        ],
        "table_name = 'detail_api' AND column_name RLIKE '^obs|^conf'",
    ),
    "flag_profile": Example(
        LOAD_TABLES,
        "geo n_rows n_provisional n_unflagged",
        [("AA", 2, 0, 2), (" aa", 1, 1, 0)],
    ),
    "unmapped_geos": Example(
        LOAD_TABLES, "geo n_rows last_year suggested_geo", [(" aa", 1, 2020, "AA")]
    ),
    "unresolved_labels": Example(
        LOAD_TABLES,
        "codelist_id code n_rows",
        [("WASTE", "W1", 2), ("WASTE", "EXP", 1), ("OBS_FLAG", "p", 1)],
    ),
    "label_parity": Example(
        LOAD_TABLES,
        "code n_rows same",
        [("GEN", 2, True), ("T", 2, True), ("W1", 1, True), ("W2", 1, False)],
    ),
    "silver_detail": Example(
        LOAD_TABLES,
        "country_name unit_label obs_value_tonnes is_export_lens is_provisional",
        [("Alder", "Tonne", 5.0, False, False)] * 2
        + [(None, "Tonne", None, True, True)],
    ),
    "balance_check": Example(
        TONNAGE_TABLES, "residual balanced", [(0.0, True)], "is_export_lens"
    ),
    "export_share": Example(
        TONNAGE_TABLES, "total_tonnes gen_share rcy_share", [(99_436.0, 0.25, None)]
    ),
    "domestic_recycling_rate": Example(
        TONNAGE_TABLES, "domestic_rate relies_on_exports", [(70.0, True)]
    ),
    "top_waste_categories": Example(
        TONNAGE_TABLES,
        "position waste_code disposal_share",
        [(1, "W2", 0.375), (2, "W3", 0.375), (3, "W1", 0.125)],
    ),
    "rate_consistency": Example(
        TONNAGE_TABLES, "implied_rate consistent", [(89.4, False)]
    ),
    "totals_detail_consistency": Example(
        TONNAGE_TABLES,
        "year finding",
        [(2018, "totals_only"), (2019, "totals_only"), (2020, "differ")],
    ),
    "vehicle_weight_check": Example(
        TONNAGE_TABLES,
        "tonnes_per_vehicle usual_tonnes_per_vehicle is_plausible",
        [(0.0009, 1.0, False), (1.1, 1.0, True), (1.0, 1.0, True)],
    ),
    "category_rollup": Example(
        TONNAGE_TABLES,
        "waste_code reported_tonnes n_children children_tonnes residual balanced",
        [("TOTAL", 257.0, 2, 255.0, 2.0, True), ("M", None, 2, 40.0, None, None)],
        "operation_code = 'DSP' AND n_children > 0",
    ),
    "gold_provenance": Example(
        {
            "totals_api": [
                observation("AA", 2020, "5", source_uri="z", loaded_at=day(1)),
                observation("AA", 2020, "5.0", source_uri="a", loaded_at=day(2)),
                observation("AA", 2020, "5.00", loaded_at=day(2)),
                observation("AA", 2020, "4", source_uri="z", loaded_at=day(9)),
                observation("AA", 2020, ":"),
                observation("AA", 2020, "2.5", "GEN", "NR", source_uri="z"),
                observation("AA", 2020, "2.6", "GEN", "NR"),
                observation("AA", 2021, "1e30", "GEN", "NR"),
            ]
        },
        "measure gold_value n_candidates obs_value source_uri",
        [
            ("recycling_rate", 5.0, 4, "5.0", "a"),
            ("vehicle_count", 3.0, 2, "2.6", None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return a result future per selected example. The queries are short, so they run concurrently."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    data_dirs = {
        item.callspec.params["name"]: tmp_path_factory.mktemp("rows")
        for item in selected_tests
    }
    queries = all_queries()

    def run_example(name):
        tables, columns, _, predicate = EXAMPLES[name]
        result_df = queries[name](spark, write_tables(data_dirs[name], **tables))
        return result_df.where(predicate).select(columns.split()).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_example, name) for name in data_dirs}


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].rows)
