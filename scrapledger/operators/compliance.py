"""Per-country compliance history and sensitivity analysis of targets and anomaly thresholds.

All windows are partitioned by area, and Gold has at most one row per area and year.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lead,
    lit,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from scrapledger.functions.numbers import safe_divide
from scrapledger.operators.gold import (
    area_history_window,
    filter_non_anomalous,
    filter_countries,
    large_swing,
    over_ceiling,
    target_conditions,
    with_previous_values,
    with_status,
)
from scrapledger.operators.reports import resolve_years
from scrapledger.policy import DEFAULT_POLICY, DOCUMENTED, Policy

MIN_TREND_YEARS = 3


def reporting_gaps(gold: DataFrame, countries: DataFrame) -> DataFrame:
    """Find each listed country's year ranges with no recycling rate in the reporting period."""
    years = resolve_years(gold)
    start = min(years, default=1)
    end = max(years, default=0)

    # A sentinel row just after the period closes trailing gaps, even if a country never reported.
    reported = (
        filter_countries(gold)
        .where(col("recycling_rate").isNotNull())
        .select("geo", "year")
    )
    sentinels = filter_countries(countries).select(
        "geo", lit(end + 1).cast("bigint").alias("year")
    )
    previous_year = lag("year", default=start - 1).over(area_history_window())
    gaps = reported.unionByName(sentinels).select(
        "geo",
        (previous_year + 1).alias("first_year"),
        (col("year") - 1).alias("last_year"),
    )

    first_year = col("first_year")
    last_year = col("last_year")
    gap_kind = (
        when((first_year == start) & (last_year == end), "never")
        .when(first_year == start, "leading")
        .when(last_year == end, "trailing")
        .otherwise("inner")
    )
    return gaps.where(first_year <= last_year).withColumns(
        {"n_years": last_year - first_year + 1, "gap_kind": gap_kind}
    )


def compliance_streaks(gold: DataFrame) -> DataFrame:
    """Group each country's consecutive years with the same status into streaks."""
    year = col("year")
    status = col("status")
    window = area_history_window()
    continues_streak = (lag(year).over(window) == year - 1) & (
        lag(status).over(window) == status
    )
    with_streak_ids = (
        with_status(filter_countries(gold))
        .where(status.isNotNull())
        .withColumns(
            {
                "starts": ~coalesce(continues_streak, lit(False)),
                "is_last": lead(year).over(window).isNull(),
            }
        )
        .withColumn("streak", count_if("starts").over(window))
    )
    streaks = with_streak_ids.groupBy(
        "geo", "streak", status.alias("streak_status")
    ).agg(
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        count("*").alias("n_years"),
        status,
        F.min("recycling_rate").alias("lowest_rate"),
        F.max("recycling_rate").alias("highest_rate"),
        bool_or("is_last").alias("is_latest"),
    )
    return streaks.drop("streak", "streak_status")


def stockpile_backlog(gold: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute each country's yearly and cumulative shortfall in tonnes against the recovery target.

    The backlog is floored at zero: a surplus reduces it, but any excess is not carried forward.
    """
    rate = col("recovery_rate")
    weight = col("weight_tonnes")
    shortfall = weight * (policy.recovery_target - rate) / 100
    shortfalls_to_date = collect_list("shortfall_tonnes").over(area_history_window())
    backlog = aggregate(
        shortfalls_to_date, lit(0.0), lambda acc, x: greatest(acc + x, lit(0.0))
    )
    return (
        filter_countries(gold)
        .where(rate.isNotNull() & (weight > 0))
        .select("geo", "year", shortfall.alias("shortfall_tonnes"))
        .withColumn("backlog_tonnes", backlog)
    )


def rate_trend(gold: DataFrame, horizon: int = 2030) -> DataFrame:
    """Fit a least-squares recycling trend per country and project it to ``horizon``.

    Anomalous years are excluded from the fit.
    """
    # Centering the years on the horizon makes the intercept equal to the projected rate.
    rate = col("recycling_rate")
    year_offset = col("year") - horizon
    trends = (
        filter_non_anomalous(gold)
        .groupBy("geo")
        .agg(
            count("*").alias("n_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            regr_slope(rate, year_offset).alias("slope"),
            regr_intercept(rate, year_offset).alias(f"rate_{horizon}"),
        )
    )
    return trends.where(col("n_years") >= MIN_TREND_YEARS)


def target_sensitivity(
    gold: DataFrame,
    recycling_targets: Sequence[float] = (80, 85, 90, 95),
    recovery_targets: Sequence[float] = (85, 90, 95, 100),
) -> DataFrame:
    """Count countries that meet both targets, miss either or are unknown, per year and pair."""

    def count_outcomes(recycling_target: float, recovery_target: float) -> Column:
        is_met = target_conditions(Policy(recycling_target, recovery_target))[
            "target_met"
        ]
        return struct(
            lit(recycling_target).alias("recycling_target"),
            lit(recovery_target).alias("recovery_target"),
            count_if(is_met).alias("n_met"),
            count_if(~is_met).alias("n_missed"),
        )

    outcomes = array(
        *[
            count_outcomes(*pair)
            for pair in product(recycling_targets, recovery_targets)
        ]
    )
    return (
        filter_countries(gold)
        .groupBy("year")
        .agg(outcomes.alias("outcomes"), count("*").alias("n_all"))
        .select("year", inline("outcomes"), "n_all")
        .withColumn("n_unknown", col("n_all") - col("n_met") - col("n_missed"))
        .drop("n_all")
    )


def anomaly_threshold_sweep(
    gold: DataFrame,
    ceilings: Sequence[float] = (100, 105, 110),
    swing_limits: Sequence[float] = (5, 10, 15, 20, 25),
) -> DataFrame:
    """Count flagged country rows and compute recall on documented anomalies per threshold pair."""
    is_documented = col("anomaly_type") == DOCUMENTED

    def count_outcomes(ceiling: float, swing_limit: float) -> Column:
        is_flagged = over_ceiling(ceiling) | large_swing(swing_limit)
        return struct(
            lit(ceiling).alias("rate_ceiling"),
            lit(swing_limit).alias("swing_limit"),
            count_if(is_flagged).alias("n_flagged"),
            count_if(is_flagged & is_documented).alias("n_caught"),
        )

    outcomes = array(
        *[count_outcomes(*pair) for pair in product(ceilings, swing_limits)]
    )
    n_caught = col("n_caught")
    n_documented = col("n_documented")
    return (
        with_previous_values(filter_countries(gold))
        .agg(outcomes.alias("outcomes"), count_if(is_documented).alias("n_documented"))
        .select(inline("outcomes"), n_documented)
        .withColumns(
            {
                "n_missed": n_documented - n_caught,
                "recall": safe_divide(n_caught, n_documented),
            }
        )
        .drop("n_documented")
    )
