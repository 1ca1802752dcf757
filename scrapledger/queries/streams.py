"""Streaming jobs, run by replaying a stored table in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrapledger.datasets import API, DETAIL, MEASURES, TOTALS
from scrapledger.session import work_folder
from scrapledger.sources.inputs import InputTables
from scrapledger.sources.landing import read_landed_files
from scrapledger.streaming.alerts import AlertStream
from scrapledger.streaming.bronze import BronzeStream
from scrapledger.streaming.job import replay
from scrapledger.streaming.monitor import LoadMonitor
from scrapledger.streaming.reconcile import ReconcileStream
from scrapledger.streaming.silver import SilverStream


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the API files in arrival order and return the records of each feed's latest file."""
    files_df = replay(
        read_landed_files(spark, data_dir, API), "landed_files", "landed_at"
    )
    records_df = BronzeStream(spark, work_folder(spark, "bronze-stream")).catch_up(
        files_df
    )
    return records_df.select("dataset", "feed", "file_id", *DETAIL.key, *MEASURES)


def stream_silver_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, label and append the pulled rows in arrival order, deduplicating redeliveries."""
    inputs = InputTables(spark, data_dir)
    work_dir = work_folder(spark, "silver-stream")
    job = SilverStream(
        spark, work_dir, inputs.table("countries"), inputs.table("code_lists")
    )
    return job.catch_up(
        _replay_pulls(inputs), state_partitions=spark.sparkContext.defaultParallelism
    )


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and retract alerts as pulls arrive, and return the active alerts."""
    inputs = InputTables(spark, data_dir)
    work_dir = work_folder(spark, "alert-stream")
    job = AlertStream(
        spark, work_dir, inputs.table("countries"), inputs.table("anomaly_notes")
    )
    return job.catch_up(_replay_pulls(inputs))


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics for incoming pulls: volume, late arrivals and unparseable rows."""
    inputs = InputTables(spark, data_dir)
    job = LoadMonitor(spark, work_folder(spark, "load-monitor"))
    return job.catch_up(
        _replay_pulls(inputs), state_partitions=spark.sparkContext.defaultParallelism
    )


def stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each incoming pull against the verified export and return the counts per pull."""
    inputs = InputTables(spark, data_dir)
    work_dir = work_folder(spark, "reconcile-stream")
    return ReconcileStream(spark, work_dir, inputs.export(TOTALS)).catch_up(
        _replay_pulls(inputs)
    )


def _replay_pulls(inputs: InputTables) -> DataFrame:
    return replay(inputs.table("totals_pulls"), "totals_pulls", "loaded_at")
