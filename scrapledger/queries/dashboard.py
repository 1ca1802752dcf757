"""Queries for the individual dashboard tables and the full dashboard refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrapledger.operators import reports
from scrapledger.operators.reports import Years
from scrapledger.plans.dashboard import refresh_dashboard
from scrapledger.plans.gold import publish_extract
from scrapledger.queries.layers import Layers
from scrapledger.session import materialize
from scrapledger.sources.warehouse import Warehouse

# Default year selection for the map, which shows only the latest selected year.
DEFAULT_MAP_YEARS = (2015, 2021, 2019)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    years: Years = None,
    map_years: Years = DEFAULT_MAP_YEARS,
) -> DataFrame:
    """Publish the extract, write all eleven panels from it, and return a summary of each."""
    warehouse = Warehouse.for_one_run(spark, "dashboard")
    publish_extract(Layers(spark, data_dir).gold(), warehouse.extract.path)
    return refresh_dashboard(warehouse.extract.path, warehouse, years, map_years)


def available_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable years in descending order."""
    return reports.available_periods(Layers(spark, data_dir).named_panel())


def period_slice(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Return the reporting countries for the selected years (default: the latest year)."""
    return reports.period_slice(
        _materialize_for_default_years(Layers(spark, data_dir).gold(), years), years
    )


def compliance_summary(
    spark: SparkSession, data_dir: str, years: Years = None
) -> DataFrame:
    """Count the reporting countries that met the recycling target in each year."""
    return reports.compliance_summary(Layers(spark, data_dir).gold(), years)


def reporting_entities(
    spark: SparkSession, data_dir: str, years: Years = None
) -> DataFrame:
    """Count distinct reporting countries in the selected years (default: the latest three)."""
    return reports.reporting_entities(
        _materialize_for_default_years(Layers(spark, data_dir).named_panel(), years),
        years,
    )


def rate_ranking(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Rank countries by status and recycling rate for the latest year."""
    return reports.rate_ranking(
        _materialize_for_default_years(Layers(spark, data_dir).gold(), years), years
    )


def period_comparison(
    spark: SparkSession, data_dir: str, years: Years = None
) -> DataFrame:
    """Compare recycling rates across years, using the latest year's countries and sort order."""
    return reports.period_comparison(
        _materialize_for_default_years(Layers(spark, data_dir).named_panel(), years),
        years,
    )


def latest_period_slice(
    spark: SparkSession, data_dir: str, years: Years = DEFAULT_MAP_YEARS
) -> DataFrame:
    """Return the latest selected year's recycling rates for the map."""
    return reports.latest_period_slice(Layers(spark, data_dir).named_panel(), years)


def aggregate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published aggregate's rates over time, along with both targets."""
    return reports.aggregate_trend(Layers(spark, data_dir).aggregate_panel())


def latest_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest recycling and recovery rates for each published aggregate."""
    return reports.latest_aggregate(Layers(spark, data_dir).aggregate_panel())


def documented_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous country-years that have a verified cause, with the explanation."""
    return reports.documented_report(Layers(spark, data_dir).gold())


def undiagnosed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country-years flagged as anomalous that have no documented cause."""
    return reports.undiagnosed_report(Layers(spark, data_dir).gold())


def _materialize_for_default_years(panel: DataFrame, years: Years) -> DataFrame:
    """Materialize if ``years`` is None, so finding the default years does not rescan Bronze."""
    return materialize(panel) if years is None else panel
