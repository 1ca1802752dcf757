"""Model queries on Gold: imputation, forecasting, clustering and anomaly cause prediction."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from scrapledger.models import causes, clusters, forecast, gap_fill, reviews
from scrapledger.queries.layers import Layers
from scrapledger.queries.tonnage import export_share

log = logging.getLogger(__name__)


def panel_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fitted recycling rate per country-year, plus the observed rate if not anomalous."""
    return gap_fill.panel_gap_fill(Layers(spark, data_dir).gold())


def rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest year's recycling rates from earlier years and log the MAE."""
    predictions = forecast.rate_forecast(Layers(spark, data_dir).named_panel())
    log.info("mean absolute error: %s", forecast.forecast_errors(predictions))
    return predictions


def target_miss_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each country's risk of missing the target in the latest year; log the Brier score."""
    risks = forecast.target_miss_risk(Layers(spark, data_dir).named_panel())
    log.info("mean squared error: %s", forecast.brier_score(risks))
    return risks


def country_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries into four clusters by their typical recycling and recovery rates."""
    return clusters.cluster_countries(Layers(spark, data_dir).gold())


def anomaly_cause_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a likely cause for each undiagnosed anomaly, training on documented anomalies."""
    return causes.suggest_causes(
        Layers(spark, data_dir).gold(), export_share(spark, data_dir)
    )


def reviewed_cause_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict causes of anomalous rates, training on analyst reviews; log held-out accuracy."""
    layers = Layers(spark, data_dir)
    suggestions = reviews.suggest_causes(
        layers.named_panel(), layers.table("anomaly_reviews")
    )
    log.info("held-out accuracy: %s", reviews.held_out_accuracy(suggestions))
    return suggestions
