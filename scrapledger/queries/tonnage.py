"""Tonnage by operation and category: mass balances, exports and consistency with the rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrapledger.datasets import DETAIL, TOTALS
from scrapledger.operators import rollup, silver, tonnage
from scrapledger.queries.layers import Layers


def operation_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot tonnage per geo, year and waste category into one column per operation."""
    return tonnage.operation_crosstab(Layers(spark, data_dir).typed(DETAIL))


def balance_check(
    spark: SparkSession, data_dir: str, tolerance: float = 0.0
) -> DataFrame:
    """Check that disposed plus recovered tonnage equals generated tonnage per waste category."""
    return tonnage.balance_check(operation_crosstab(spark, data_dir), tolerance)


def category_rollup(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Compare each waste category's tonnage with the sum of its children, at every level."""
    layers = Layers(spark, data_dir)
    combined_df = layers.api(DETAIL).unionByName(layers.table("detail_nested"))
    typed_df = silver.typed_observations(combined_df, DETAIL)
    return rollup.category_rollup(typed_df, layers.table("waste_tree"), tolerance)


def export_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exported vehicles as a share of each geo's tonnage."""
    layers = Layers(spark, data_dir)
    return tonnage.export_share(layers.typed(DETAIL), layers.table("countries"))


def domestic_recycling_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recycling rates without exports; flag countries that need them to meet the target."""
    panel_df = Layers(spark, data_dir).named_panel()
    return tonnage.domestic_recycling_rate(
        panel_df, operation_crosstab(spark, data_dir)
    )


def top_waste_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three waste categories by disposed tonnage for each geo and year."""
    return tonnage.top_waste_categories(Layers(spark, data_dir).typed(DETAIL))


def rate_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each published rate with the rate implied by the published tonnage."""
    return tonnage.rate_consistency(Layers(spark, data_dir).typed(TOTALS))


def totals_detail_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both datasets report the same scrapped tonnage for each geo and year."""
    layers = Layers(spark, data_dir)
    return tonnage.totals_detail_consistency(layers.typed(TOTALS), layers.typed(DETAIL))


def vehicle_weight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tonnes per scrapped vehicle for each geo and year with that geo's median."""
    return tonnage.vehicle_weight_check(Layers(spark, data_dir).panel())
