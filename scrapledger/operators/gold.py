"""Build Gold from totals observations: one row per area and year, with targets and anomalies.

Observations are first aggregated to a yearly panel, mostly map-side. Each area then has at most
one row per year regardless of its observation count, so the per-area window and the join to the
countries cannot be skewed, and they share one shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    lag,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from scrapledger.datasets import OPERATION, TOTALS, UNIT
from scrapledger.functions.text import MAX_YEAR
from scrapledger.operators.silver import COUNTRY_COLUMNS, has_flag, typed_observations
from scrapledger.policy import (
    DEFAULT_POLICY,
    DOCUMENTED,
    RATES,
    UNDIAGNOSED,
    UNDIAGNOSED_NOTE,
    Policy,
)

# Maps each Gold measure to the (operation, unit) under which it is published.
SERIES = {
    "recycling_rate": ("RCY_REU", "PC"),
    "recovery_rate": ("RCV_REU", "PC"),
    "vehicle_count": ("GEN", "NR"),
    "weight_tonnes": ("GEN", "T"),
}

FLAG_COLUMNS = tuple(f"any_{meaning}" for meaning in TOTALS.flags)

# Lineage columns that identify a value's source row, in tie-breaking order.
SOURCE_COLUMNS = (
    "loaded_at",
    "source_uri",
    "dataflow",
    "last_update",
    "obs_flag",
    "obs_value",
)

GOLD_TYPES = {
    "geo": "string",
    "iso_code": "string",
    "country_name": "string",
    "is_member": "boolean",
    "is_aggregate": "boolean",
    "year": "bigint",
    "recycling_rate": "double",
    "recovery_rate": "double",
    "target_met_recycling": "boolean",
    "target_met_recovery": "boolean",
    "target_met": "boolean",
    "vehicle_count": "bigint",
    "weight_tonnes": "double",
    "any_estimated": "boolean",
    "any_imputed": "boolean",
    "any_low_reliability": "boolean",
    "anomaly_type": "string",
    "anomaly_note": "string",
}


def build_yearly_panel(
    observations: DataFrame,
    series: Mapping[str, tuple[str, str]] = SERIES,
    keys: Sequence[str] = ("geo", "year"),
) -> DataFrame:
    """Pivot typed or Silver totals to one row per area and year.

    Each measure is the maximum value of its series. A flag is set if any row in the group has it,
    including rows of series that were not requested.
    """
    measures = [
        F.max(when(_is_series(operation, unit), col("obs_value"))).alias(name)
        for name, (operation, unit) in series.items()
    ]
    flags = [
        bool_or(has_flag(meaning)).alias(name)
        for meaning, name in zip(TOTALS.flags, FLAG_COLUMNS, strict=True)
    ]
    return observations.groupBy(*keys).agg(*measures, *flags)


def with_countries(panel: DataFrame, countries: DataFrame) -> DataFrame:
    """Left-join the country columns to a yearly panel; unmatched areas get nulls."""
    return panel.join(countries.select(*COUNTRY_COLUMNS), "geo", "left")


def area_history_window() -> WindowSpec:
    """Return a window partitioned by area and ordered by ascending year."""
    return Window.partitionBy("geo").orderBy("year")


def with_previous_values(
    panel: DataFrame, columns: Sequence[str] = ("year", *RATES)
) -> DataFrame:
    """Add ``prev_<column>`` from the area's previous row, regardless of year gaps or null rates."""
    window = area_history_window()
    return panel.withColumns(
        {f"prev_{name}": lag(name).over(window) for name in columns}
    )


def over_ceiling(ceiling: float) -> Column:
    """Check whether either rate exceeds the ceiling; null if neither does and a rate is missing."""
    recycling, recovery = (col(rate) > ceiling for rate in RATES)
    return recycling | recovery


def large_swing(limit: float) -> Column:
    """Check whether either rate's absolute change exceeds the limit, using unrounded doubles."""
    recycling, recovery = (
        F.abs(col(rate) - col(f"prev_{rate}")) > limit for rate in RATES
    )
    return recycling | recovery


def screen_anomalies(panel: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the previous rates, the results of both anomaly rules and ``looks_anomalous``."""
    rules = {
        "over_ceiling": over_ceiling(policy.rate_ceiling),
        "large_swing": large_swing(policy.swing_limit),
    }
    screened = with_previous_values(panel).withColumns(rules)
    return screened.withColumn(
        "looks_anomalous", col("over_ceiling") | col("large_swing")
    )


def target_conditions(policy: Policy = DEFAULT_POLICY) -> dict[str, Column]:
    """Return a condition per target and their conjunction; a missing rate is null, not false."""
    recycling_met = col("recycling_rate") >= policy.recycling_target
    recovery_met = col("recovery_rate") >= policy.recovery_target
    return {
        "target_met_recycling": recycling_met,
        "target_met_recovery": recovery_met,
        "target_met": recycling_met & recovery_met,
    }


def with_countries_and_notes(
    panel: DataFrame, countries: DataFrame, notes: DataFrame
) -> DataFrame:
    """Add the country columns and the ``cause_note`` that matches the ISO code and year.

    Notes are joined as one year-keyed map per area. This avoids a second shuffle of the panel,
    which would be skewed by null ISO codes. Conflicting notes for an area and year raise an error.
    """
    notes_by_year = (
        notes.where(col("ref_year").between(0, MAX_YEAR))
        .join(countries.select("geo", "iso_code"), "iso_code")
        .groupBy("geo")
        .agg(
            map_from_entries(collect_set(struct("ref_year", "cause_note"))).alias(
                "notes"
            )
        )
    )
    return (
        with_countries(panel, countries)
        .join(notes_by_year, "geo", "left")
        .withColumn("cause_note", try_element_at("notes", "year"))
        .drop("notes")
    )


def classify_anomalies(panel: DataFrame) -> DataFrame:
    """Add ``anomaly_type`` and ``anomaly_note``; a note takes precedence even if no rule fired."""
    note = col("cause_note")
    is_flagged = col("looks_anomalous")
    return panel.withColumns(
        {
            "anomaly_type": when(note.isNotNull(), DOCUMENTED).when(
                is_flagged, UNDIAGNOSED
            ),
            "anomaly_note": coalesce(note, when(is_flagged, UNDIAGNOSED_NOTE)),
        }
    )


def build_gold_table(
    panel: DataFrame,
    countries: DataFrame,
    notes: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build Gold from :func:`build_yearly_panel` output, which must hold each area's full history."""
    classified = classify_anomalies(
        with_countries_and_notes(screen_anomalies(panel, policy), countries, notes)
    )
    vehicle_count = _round_vehicle_count(col("vehicle_count"))
    classified = classified.withColumns(
        {**target_conditions(policy), "vehicle_count": vehicle_count}
    )
    return classified.select(*GOLD_TYPES)


def trace_gold_lineage(bronze_totals: DataFrame) -> DataFrame:
    """Return each Gold measure value, as ``gold_value``, with its source Bronze row.

    Gold takes the maximum of the ``n_candidates`` rows that have a numeric value. Ties are broken
    by the latest load time, then by the remaining ``SOURCE_COLUMNS`` in descending order, nulls
    last. A single aggregate selects the source, so all of its columns come from the same row.
    """
    with_raw = bronze_totals.withColumn("raw", struct(*SOURCE_COLUMNS))
    measure = coalesce(
        *[when(_is_series(*series), name) for name, series in SERIES.items()]
    )
    candidates = typed_observations(with_raw, TOTALS, keep=["raw"]).withColumn(
        "measure", measure
    )
    best_candidates = (
        candidates.dropna(subset=["measure", "obs_value"])
        .groupBy("geo", "year", "measure")
        .agg(
            F.max(struct("obs_value", "raw")).alias("best"),
            F.count("*").alias("n_candidates"),
        )
    )
    max_value = col("best.obs_value")
    gold_value = when(
        col("measure") == "vehicle_count", _round_vehicle_count(max_value)
    ).otherwise(max_value)
    return best_candidates.select(
        "geo",
        "year",
        "measure",
        gold_value.alias("gold_value"),
        "n_candidates",
        "best.raw.*",
    ).dropna(subset="gold_value")


def filter_countries(gold: DataFrame) -> DataFrame:
    """Return the rows of listed countries, excluding aggregates and unlisted areas."""
    return gold.where(~col("is_aggregate"))


def filter_aggregates(gold: DataFrame) -> DataFrame:
    """Return the rows of published aggregates, whose values are never derived from country rows."""
    return gold.where(col("is_aggregate"))


def filter_non_anomalous(gold: DataFrame) -> DataFrame:
    """Return country rows with a recycling rate and no documented or undiagnosed anomaly."""
    is_non_anomalous = col("recycling_rate").isNotNull() & col("anomaly_type").isNull()
    return filter_countries(gold).where(is_non_anomalous)


def with_status(gold: DataFrame) -> DataFrame:
    """Add ``status``: documented or undiagnosed, otherwise pass or fail on the recycling target."""
    anomaly_type = col("anomaly_type")
    is_met = col("target_met_recycling")
    status = (
        when(anomaly_type == DOCUMENTED, "documented")
        .when(anomaly_type == UNDIAGNOSED, "undiagnosed")
        .when(is_met, "pass")
        .when(~is_met, "fail")
    )
    return gold.withColumn("status", status)


def _round_vehicle_count(count: Column) -> Column:
    return F.round(count).try_cast("bigint")


def _is_series(operation: str, unit: str) -> Column:
    return (col(OPERATION.code) == operation) & (col(UNIT.code) == unit)
