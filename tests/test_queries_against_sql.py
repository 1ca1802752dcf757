"""Check that every query with a DuckDB reference statement returns exactly the same rows."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from scrapledger.operators.joins import BROADCAST_BYTES_SETTING, SALT_ROWS_SETTING
from scrapledger.queries.catalog import all_queries
from tests.compare import assert_matches_sql, run_sql

QUERIES = all_queries()


def statement_of(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


def compare(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(QUERIES[name](spark, data_dir), statement_of(name), data_dir)


@pytest.fixture(scope="module", params=["medium_data", "awkward_data", "empty_data"])
def comparisons(request, spark):
    """Compare each selected query with its SQL on one dataset and return futures by query name.

    The queries are short, so several run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = sorted({item.callspec.params["name"] for item in selected_tests})
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(compare, spark, name, data_dir) for name in query_names
        }


@pytest.mark.parametrize("name", [name for name in QUERIES if statement_of(name)])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_reference_sql_returns_rows_on_edge_case_data(awkward_data):
    names = filter(statement_of, QUERIES)
    assert [
        name for name in names if not run_sql(statement_of(name), awkward_data).num_rows
    ] == []


@pytest.mark.parametrize(
    "name",
    [
        "silver_detail",
        "keyed_align",
        "reconcile_by_country",
        "claim_source_search",
        "totals_merge",
    ],
)
def test_result_is_unchanged_with_broadcast_disabled(
    spark, awkward_data, settings, name
):
    settings(BROADCAST_BYTES_SETTING, 0)
    settings(SALT_ROWS_SETTING, 1)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    compare(spark, name, awkward_data)


@pytest.mark.parametrize("name", ["vintage_check", "gold_as_of", "stream_load_monitor"])
def test_result_does_not_depend_on_time_zone_or_ansi_mode(
    spark, awkward_data, settings, name
):
    settings("spark.sql.session.timeZone", "Europe/Berlin")
    settings("spark.sql.ansi.enabled", False)
    compare(spark, name, awkward_data)
