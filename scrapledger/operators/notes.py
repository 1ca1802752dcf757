"""Validate hand-written notes and the figures they quote against the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    struct,
    transform,
    when,
)

from scrapledger.operators.joins import balanced_join
from scrapledger.policy import RATES
from scrapledger.session import materialize


def claim_check(claims: DataFrame, panel: DataFrame) -> DataFrame:
    """Compare each quoted figure with the actual rate; ``holds`` is null if either is missing."""
    return _with_actual_rates(claims, panel).select(
        *claims.columns, "actual_value", "holds"
    )


def find_claim_sources(
    claims: DataFrame, panel: DataFrame, countries: DataFrame
) -> DataFrame:
    """Look up each incorrect figure in other years, the other rate and aggregate areas.

    Candidates are first aggregated to one row per value, so common values cause no join fan-out.
    """
    panel = materialize(panel.select("geo", "year", *RATES))
    failed_claims = materialize(_with_actual_rates(claims, panel).where(~col("holds")))
    rates = panel.unpivot(
        ["geo", "year"], list(RATES), "rate_name", "quoted_value"
    ).dropna()

    area_join_key = ["geo", "rate_name", "quoted_value"]
    years = rates.groupBy(*area_join_key).agg(collect_list("year").alias("years"))
    year_distances = transform(
        "years", lambda year: struct(F.abs(year - col("ref_year")), year.alias("year"))
    )
    same_area_matches = balanced_join(failed_claims, years, area_join_key).select(
        "claim_id",
        array_min(year_distances)["year"].alias("other_year"),
        col("quoted_value").eqNullSafe(col("other_value")).alias("is_other_rate"),
    )

    year_join_key = ["ref_year", "rate_name", "quoted_value"]
    aggregates = (
        rates.join(countries.where("is_aggregate"), "geo", "left_semi")
        .withColumnRenamed("year", "ref_year")
        .groupBy(*year_join_key)
        .agg(count("*").alias("n_aggregates"), F.min("geo").alias("aggregate_geo"))
    )
    aggregate_matches = balanced_join(failed_claims, aggregates, year_join_key).select(
        "claim_id",
        coalesce("n_aggregates", lit(0)).alias("n_aggregates"),
        "aggregate_geo",
    )
    return same_area_matches.join(aggregate_matches, "claim_id")


def note_audit(
    notes: DataFrame, screened: DataFrame, countries: DataFrame
) -> DataFrame:
    """Count the screened panel rows that match each note, and how many look anomalous."""
    iso_lookup = countries.select("geo", "iso_code").dropna()
    match_counts = (
        screened.join(iso_lookup, "geo")
        .groupBy("iso_code", col("year").alias("ref_year"))
        .agg(
            count("*").alias("n_matched"),
            count_if("looks_anomalous").alias("n_anomalous"),
        )
    )
    known_codes = iso_lookup.select("iso_code", lit(True).alias("is_listed")).distinct()
    finding = (
        when(col("is_listed").isNull(), "unknown_country")
        .when(col("n_matched") == 0, "no_data")
        .when(col("n_anomalous") == 0, "rule_silent")
        .otherwise("confirmed")
    )
    return (
        notes.select("iso_code", "ref_year")
        .join(known_codes, "iso_code", "left")
        .join(match_counts, ["iso_code", "ref_year"], "left")
        .fillna({"n_matched": 0, "n_anomalous": 0})
        .select(
            "iso_code", "ref_year", "n_matched", "n_anomalous", finding.alias("finding")
        )
    )


def _with_actual_rates(claims: DataFrame, panel: DataFrame) -> DataFrame:
    """Add the named rate, the other rate for that area and year, and whether the claim holds."""
    rates = panel.select("geo", col("year").alias("ref_year"), *RATES)
    recycling, recovery = map(col, RATES)
    is_recycling, is_recovery = (col("rate_name") == rate for rate in RATES)
    actual = when(is_recycling, recycling).when(is_recovery, recovery)
    other = when(is_recycling, recovery).when(is_recovery, recycling)
    return balanced_join(claims, rates, ["geo", "ref_year"]).withColumns(
        {
            "actual_value": actual,
            "other_value": other,
            "holds": col("quoted_value") == actual,
        }
    )
