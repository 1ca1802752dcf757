"""Reconciliation of the manual export load against the automated API load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scrapledger.datasets import DATASETS, DETAIL, Dataset
from scrapledger.operators import reconcile
from scrapledger.operators.frames import union_datasets
from scrapledger.operators.reconcile import CONTROL, REAL
from scrapledger.plans import bronze
from scrapledger.plans import reconcile as job
from scrapledger.queries.layers import DEFAULT_LOAD_TIME, Layers
from scrapledger.session import run_concurrently
from scrapledger.sources.inputs import InputTables
from scrapledger.sources.warehouse import Warehouse


def reconcile_loads(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check per dataset that keys are unique, values match and the negative control fires."""
    return job.reconcile_loads(_loads(spark, data_dir), strict)


def warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed export and API files into a warehouse and count their differences."""
    warehouse = Warehouse.for_one_run(spark, "reconciled")
    load_actions = [
        partial(bronze.load_exports, data_dir, warehouse, DEFAULT_LOAD_TIME),
        partial(
            bronze.ingest_pulls, data_dir, warehouse, DEFAULT_LOAD_TIME, uploads=False
        ),
    ]
    run_concurrently(spark, load_actions)
    return job.reconcile_warehouse(warehouse)


def diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched rows and mismatched values between the two loads, per dataset."""
    comparison_df = job.union_comparison_rows(_loads(spark, data_dir), [REAL])
    return reconcile.differences(comparison_df, ["dataset"], [REAL]).drop("stage")


def negative_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count differences with the API load shifted by a year, to verify that they are detected."""
    comparison_df = job.union_comparison_rows(_loads(spark, data_dir), [CONTROL])
    return reconcile.negative_control(comparison_df, ["dataset"])


def reconcile_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count differences per geo, so that only the affected geos need to be pulled again."""
    comparison_df = job.union_comparison_rows(
        _loads(spark, data_dir), [REAL], by=["geo"]
    )
    counts_df = reconcile.differences(comparison_df, ["dataset", "geo"], [REAL]).drop(
        "stage"
    )
    return counts_df.withColumn("is_identical", col("total_diff") == 0)


def keyed_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the two detail loads on their key, including rows present in only one of them."""
    inputs = InputTables(spark, data_dir)
    return reconcile.keyed_align(inputs.export(DETAIL), inputs.api(DETAIL), DETAIL.key)


def cutover_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver detail rows that a cutover from the export to the API would change."""
    layers = Layers(spark, data_dir)
    return reconcile.cutover_diff(
        layers.export(DETAIL), layers.api(DETAIL), DETAIL, layers.codes()
    )


def vintage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dataset versions of both loads and report the publisher's update timestamps."""
    loads = _loads(spark, data_dir)
    return union_datasets(lambda dataset: reconcile.vintage_check(*loads[dataset]))


def _loads(spark: SparkSession, data_dir: str) -> dict[Dataset, job.BronzeLoads]:
    inputs = InputTables(spark, data_dir)
    return {
        dataset: job.BronzeLoads(inputs.export(dataset), inputs.api(dataset))
        for dataset in DATASETS
    }
