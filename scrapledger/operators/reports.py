"""Dashboard reports computed from the Gold table.

For reports that accept ``years``, ``None`` selects a default from the years with country data, and
an empty collection raises an error. Anomalies are classified in Gold, so the year selection never
changes a row's status.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from scrapledger.functions.text import percent_text
from scrapledger.operators.frames import with_row_number
from scrapledger.operators.gold import (
    filter_aggregates,
    area_history_window,
    filter_countries,
    with_status,
)
from scrapledger.policy import DEFAULT_POLICY, DOCUMENTED, RATES, UNDIAGNOSED, Policy

Years = Collection[int] | None

# Display label for each status. The key order defines the sort order of the ranking.
STATUS_LABELS = {
    "pass": "Meets {target:g}% target",
    "fail": "Below {target:g}% target",
    "documented": "Documented anomaly",
    "undiagnosed": "Flagged, undiagnosed",
}

# Default number of recent years included in the year comparison reports.
COMPARED_YEARS = 3


def require_years(years: Years) -> None:
    """Raise ``ValueError`` if ``years`` is an empty collection."""
    if years is not None and len(years) == 0:
        raise ValueError("choose at least one year")


def resolve_years(
    gold: DataFrame, years: Years = None, newest: int | None = None
) -> list[int]:
    """Return the selected years in descending order.

    Defaults to all available years, limited to the most recent ``newest`` if that is set.
    """
    require_years(years)
    if years is not None:
        return sorted(set(years), reverse=True)
    # Safe to collect: years have four digits, so the result is small regardless of Gold's size.
    year_rows = filter_countries(gold).select("year").distinct().collect()
    return sorted((row.year for row in year_rows), reverse=True)[:newest]


def status_class(gold: DataFrame) -> DataFrame:
    """Return the status and scope of each Gold row.

    Areas missing from the country table have a null scope and are excluded from the other reports.
    """
    is_aggregate = col("is_aggregate")
    return with_status(gold).select(
        "geo",
        "year",
        "country_name",
        when(is_aggregate, "aggregate").when(~is_aggregate, "country").alias("scope"),
        *RATES,
        coalesce("anomaly_type", lit("none")).alias("anomaly_type"),
        "status",
    )


def available_periods(gold: DataFrame) -> DataFrame:
    """Return the years with country rows, with or without rates, numbered from the latest."""
    years_desc = sort_array(collect_set("year"), asc=False)
    years_df = filter_countries(gold).agg(years_desc.alias("years"))
    return years_df.select(posexplode("years").alias("index", "year")).select(
        "year",
        (col("index") + 1).cast("bigint").alias("position"),
        (col("index") == 0).alias("is_default"),
    )


def period_slice(gold: DataFrame, years: Years = None) -> DataFrame:
    """Return the countries with a recycling rate in the selected years (default: the latest)."""
    reporting_df = _filter_reporting_countries(
        gold, resolve_years(gold, years, newest=1)
    )
    return with_status(reporting_df).select(
        "geo", "year", "country_name", *RATES, "status"
    )


def compliance_summary(gold: DataFrame, years: Years = None) -> DataFrame:
    """Count the passing and reporting countries per selected year (default: all years).

    An anomalous country above the target counts only toward the total.
    """
    status_df = with_status(filter_countries(gold)).select(
        "year", "status", "recycling_rate"
    )
    if years is not None:
        selected_years = resolve_years(gold, years)
        status_df = _pad_years(
            status_df.where(col("year").isin(selected_years)), selected_years
        )
    return status_df.groupBy("year").agg(
        count_if(col("status") == "pass").alias("n_pass"),
        count("recycling_rate").alias("n_total"),
    )


def reporting_entities(gold: DataFrame, years: Years = None) -> DataFrame:
    """Count the distinct reporting country names and areas per selected year.

    The row with a null year holds the distinct counts across all selected years.
    """
    selected_years = resolve_years(gold, years, newest=COMPARED_YEARS)
    grouping_year = explode(array("year", lit(None))).alias("year")
    df = _filter_reporting_countries(gold, selected_years).select(
        grouping_year, "country_name", "geo"
    )
    return (
        _pad_years(df, [*selected_years, None])
        .groupBy("year")
        .agg(
            count_distinct("country_name").alias("n_countries"),
            count_distinct("geo").alias("n_geos"),
        )
    )


def rate_ranking(
    gold: DataFrame, years: Years = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank countries in the latest selected year by status, then by ascending recycling rate."""
    latest_years = resolve_years(gold, years, newest=1)[:1]
    status_df = with_status(_filter_reporting_countries(gold, latest_years))
    status_df = status_df.select(
        "geo", "country_name", "year", "recycling_rate", "status"
    )
    status_order = array_position(lit(list(STATUS_LABELS)), col("status")).cast("int")
    labels = [
        label.format(target=policy.recycling_target) for label in STATUS_LABELS.values()
    ]
    ranked_df = with_row_number(
        status_df, status_order, "recycling_rate", "country_name", "geo"
    )
    return ranked_df.withColumn("status_label", element_at(lit(labels), status_order))


def period_comparison(gold: DataFrame, years: Years = None) -> DataFrame:
    """Return the recycling rate per country and selected year.

    Includes only countries that report in the latest selected year, ranked by that year's rate.
    """
    selected_years = resolve_years(gold, years, newest=COMPARED_YEARS)
    rates_by_year = map_from_entries(collect_list(struct("year", "recycling_rate")))
    latest_year = lit(max(selected_years, default=None)).cast("bigint")
    country_rates_df = (
        _filter_reporting_countries(gold, selected_years)
        .groupBy("geo", "country_name")
        .agg(rates_by_year.alias("rates"))
        .withColumn("latest_rate", try_element_at("rates", latest_year))
        .dropna(subset="latest_rate")
    )
    return (
        with_row_number(country_rates_df, "latest_rate", "country_name", "geo")
        .withColumn("year", _explode_years(selected_years))
        .withColumn("recycling_rate", try_element_at("rates", "year"))
        .drop("rates", "latest_rate")
    )


def latest_period_slice(gold: DataFrame, years: Years = None) -> DataFrame:
    """Return the recycling rates of the latest selected year for the dashboard map."""
    reporting_df = _filter_reporting_countries(
        gold, resolve_years(gold, years, newest=1)[:1]
    )
    return reporting_df.select(
        "geo", "iso_code", "country_name", "year", "recycling_rate"
    )


def aggregate_trend(gold: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return each published aggregate's rates and both targets, numbered from the earliest year."""
    position = row_number().over(area_history_window())
    return filter_aggregates(gold).select(
        "geo",
        "country_name",
        "year",
        position.cast("bigint").alias("position"),
        *RATES,
        lit(float(policy.recycling_target)).alias("recycling_target"),
        lit(float(policy.recovery_target)).alias("recovery_target"),
    )


def latest_aggregate(gold: DataFrame) -> DataFrame:
    """Return the latest row for each published aggregate, even if its rates are null."""
    latest_record = max_by(struct("country_name", "year", *RATES), "year")
    latest_df = (
        filter_aggregates(gold).groupBy("geo").agg(latest_record.alias("newest"))
    )
    return latest_df.select("geo", "newest.*").select("*", *_formatted_rate_columns())


def documented_report(gold: DataFrame) -> DataFrame:
    """Return the country-years with a documented, verified anomaly cause, including the note."""
    return _anomaly_report(gold, DOCUMENTED, "anomaly_note")


def undiagnosed_report(gold: DataFrame) -> DataFrame:
    """Return the country-years flagged as anomalous with no documented cause."""
    return _anomaly_report(gold, UNDIAGNOSED)


def _anomaly_report(
    gold: DataFrame, anomaly_type: str, *extra_columns: str
) -> DataFrame:
    df = filter_countries(gold).where(col("anomaly_type") == anomaly_type)
    df = df.select(
        "geo", "country_name", "year", *_formatted_rate_columns(), *extra_columns
    )
    return with_row_number(df, "country_name", "year", "geo")


def _formatted_rate_columns() -> list[Column]:
    return [
        percent_text(col("recycling_rate")).alias("recycling_text"),
        percent_text(col("recovery_rate")).alias("recovery_text"),
    ]


def _filter_reporting_countries(gold: DataFrame, years: list[int]) -> DataFrame:
    return filter_countries(gold).where(
        col("year").isin(years) & col("recycling_rate").isNotNull()
    )


def _explode_years(years: list[int | None]) -> Column:
    return explode(lit(years).cast("array<bigint>"))


def _pad_years(df: DataFrame, years: list[int | None]) -> DataFrame:
    """Append a null-filled row per year so that years without data get a count of zero."""
    padding_df = df.sparkSession.range(1, numPartitions=1).select(
        _explode_years(years).alias("year")
    )
    return df.unionByName(padding_df, allowMissingColumns=True)
