"""Queries for each country's compliance with the targets over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrapledger.operators import compliance
from scrapledger.queries.layers import Layers
from scrapledger.session import materialize


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find year ranges with no recycling rate. These do not count as missed targets."""
    layers = Layers(spark, data_dir)
    return compliance.reporting_gaps(
        materialize(layers.named_panel()), layers.table("countries")
    )


def compliance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each country's history into streaks of passing, failing and anomalous years."""
    return compliance.compliance_streaks(Layers(spark, data_dir).gold())


def stockpile_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's running backlog against the recovery target, in tonnes."""
    return compliance.stockpile_backlog(Layers(spark, data_dir).named_panel())


def target_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the countries per year that would meet alternative recycling and recovery targets."""
    return compliance.target_sensitivity(Layers(spark, data_dir).named_panel())


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows flagged and documented cases detected at alternative anomaly thresholds."""
    return compliance.anomaly_threshold_sweep(Layers(spark, data_dir).gold())


def rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each country's recycling trend, excluding anomalous years, and extrapolate to 2030."""
    return compliance.rate_trend(Layers(spark, data_dir).gold())
