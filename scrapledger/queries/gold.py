"""Queries for the Gold table, its extract, and its anomaly and status classifications."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from scrapledger.datasets import LINEAGE_COLUMNS, TOTALS
from scrapledger.operators import reports
from scrapledger.operators.frames import union_tables
from scrapledger.operators.gold import trace_gold_lineage, screen_anomalies
from scrapledger.plans.audit import audit_warehouse, summarize_published_tables
from scrapledger.plans.bronze import ingest_api
from scrapledger.plans.gold import build_gold, publish_extract
from scrapledger.plans.refresh import full_refresh, rebuild_gold
from scrapledger.plans.silver import register_views, publish_session_view
from scrapledger.policy import RATES
from scrapledger.queries.layers import DEFAULT_LOAD_TIME, Layers
from scrapledger.session import work_folder
from scrapledger.sources.warehouse import Warehouse

# Default cutoff for the initial load. Files that landed at or after it are left for the reload.
DEFAULT_FIRST_LOAD_UNTIL = datetime(2025, 9, 1, tzinfo=UTC)


def gold_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return Gold: rates, targets, volumes, flags and anomalies per area and year."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse.for_one_run(spark, "gold")
    countries = layers.table("countries")
    notes = layers.table("anomaly_notes")
    totals = publish_session_view(
        layers.api(TOTALS), TOTALS, countries, layers.codes(), measured=False
    )
    return build_gold(warehouse, totals, countries, notes)


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the landed files, then reopen and audit it in a new session."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse.for_one_run(spark, "audited")
    countries = layers.table("countries")
    notes = layers.table("anomaly_notes")
    full_refresh(
        data_dir, warehouse, DEFAULT_LOAD_TIME, countries, notes, uploads=False
    )
    results = audit_warehouse(
        Warehouse(spark.newSession(), warehouse.root, f"{warehouse.database}_audit")
    )
    return spark.createDataFrame(results.toArrow())


def warehouse_reload(
    spark: SparkSession,
    data_dir: str,
    first_load_until: datetime = DEFAULT_FIRST_LOAD_UNTIL,
) -> DataFrame:
    """Summarize published tables from one reader session, before and after reload and rebuild."""
    layers = Layers(spark, data_dir)
    writer = Warehouse.for_one_run(spark, "reloaded")
    load_kwargs = {"landing_folder": data_dir, "warehouse": writer, "uploads": False}
    lookups = {
        "countries": layers.table("countries"),
        "notes": layers.table("anomaly_notes"),
    }
    full_refresh(
        **load_kwargs,
        **lookups,
        loaded_at=DEFAULT_LOAD_TIME,
        landed_before=first_load_until,
    )
    reader = Warehouse(spark.newSession(), writer.root, f"{writer.database}_reader")
    register_views(reader)

    def snapshot_summary() -> DataFrame:
        summary = summarize_published_tables(reader)
        path = work_folder(spark, "figures")
        summary.write.parquet(path)
        return spark.read.schema(summary.schema).parquet(path)

    stages = {"before": snapshot_summary()}
    ingest_api(**load_kwargs, loaded_at=DEFAULT_LOAD_TIME + timedelta(days=1))
    stages["reloaded"] = snapshot_summary()
    rebuild_gold(writer)
    return union_tables({**stages, "rebuilt": snapshot_summary()}, "stage")


def gold_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each Gold value to its raw text, flag, dataset version, source file and load time."""
    gold_columns = ("geo", "year", "measure", "gold_value", "n_candidates")
    source_columns = (
        "obs_value",
        "obs_flag",
        "dataflow",
        "last_update",
        *LINEAGE_COLUMNS,
    )
    return trace_gold_lineage(Layers(spark, data_dir).api(TOTALS)).select(
        *gold_columns, *source_columns
    )


def extract_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold as a sorted CSV extract and read it back as a typed DataFrame."""
    return publish_extract(
        Layers(spark, data_dir).gold(), work_folder(spark, "extract")
    )


def anomaly_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area-year's current and previous rates and the anomaly rules triggered."""
    return screen_anomalies(
        Layers(spark, data_dir).panel().select("geo", "year", *RATES)
    )


def status_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each Gold row by dashboard status and scope (country or aggregate)."""
    return reports.status_class(Layers(spark, data_dir).gold())
