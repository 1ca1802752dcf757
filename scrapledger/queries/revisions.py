"""Revisions from later pulls of the totals: change detection and incremental table updates."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from scrapledger.datasets import TOTALS
from scrapledger.operators import revisions
from scrapledger.plans import incremental
from scrapledger.queries.layers import Layers
from scrapledger.sources.warehouse import Warehouse

# Default timestamp for the point-in-time rebuild of Gold.
DEFAULT_AS_OF = datetime(2025, 9, 1, tzinfo=UTC)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that changed between the last two pulls of each geo."""
    return revisions.snapshot_diff(Layers(spark, data_dir).table("totals_pulls"))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each observation's versions with their validity intervals (SCD Type 2)."""
    pulls_df = Layers(spark, data_dir).table("totals_pulls")
    return incremental.store_revision_history(
        Warehouse.for_one_run(spark, "history"), pulls_df
    )


def totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table with the Bronze totals, merge in each geo's latest pull and return it."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse.for_one_run(spark, "merge")
    incremental.seed_merged_totals(warehouse, layers.api(TOTALS))
    incremental.merge_pulls(warehouse, layers.table("totals_pulls"))
    return warehouse.merged_totals.read()


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, n_batches: int = 2
) -> DataFrame:
    """Write Gold, apply the pulls to it in batches and return the final table."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse.for_one_run(spark, "gold-refresh")
    warehouse.gold.replace(layers.gold())
    pulls_df, countries_df, notes_df = map(
        layers.table, ("totals_pulls", "countries", "anomaly_notes")
    )
    return incremental.refresh_gold(
        warehouse, pulls_df, countries_df, notes_df, n_batches
    )


def gold_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild Gold at a point in time, using only the rows loaded by ``as_of``."""
    layers = Layers(spark, data_dir)
    pulls_df = revisions.filter_as_of(layers.table("totals_pulls"), as_of)
    revision = revisions.revise_totals(layers.api(TOTALS), pulls_df)
    return layers.gold(revision.kept.unionByName(revision.pulled))


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (geo, year) rows whose rates or status changed with the latest pulls."""
    layers = Layers(spark, data_dir)
    revision = revisions.revise_totals(layers.api(TOTALS), layers.table("totals_pulls"))
    # Skip geos that were never pulled again, since they cannot have changed.
    return revisions.revision_impact(
        layers.gold(revision.superseded), layers.gold(revision.pulled)
    )
