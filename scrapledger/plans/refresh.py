"""End-to-end pipelines that publish the extract from landing files, Bronze or the archive."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scrapledger.datasets import API, DATASETS, TOTALS, Dataset
from scrapledger.operators.silver import typed_observations
from scrapledger.plans.bronze import LoadReport, to_bronze_rows, ingest_api
from scrapledger.plans.gold import build_gold, replace_gold
from scrapledger.plans.silver import register_views, check_bronze, prepare_silver
from scrapledger.policy import DEFAULT_POLICY, Policy
from scrapledger.session import run_concurrently
from scrapledger.sources.warehouse import Warehouse


def refine(
    warehouse: Warehouse,
    countries: DataFrame,
    notes: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    strict: bool = False,
) -> DataFrame:
    """Validate Bronze, rebuild Gold from it, register the Silver and Gold views and return Gold."""
    prepare_silver(warehouse, countries, strict)
    gold = build_gold(
        warehouse,
        _read_silver_totals(warehouse),
        warehouse.countries.read(),
        notes,
        policy,
    )
    register_views(warehouse)
    return gold


def full_refresh(
    landing_folder: str,
    warehouse: Warehouse,
    loaded_at: datetime,
    countries: DataFrame,
    notes: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    uploads: bool = True,
    landed_before: datetime | None = None,
) -> LoadReport:
    """Load Bronze, build Gold and publish the extract, skipping invalid files.

    Each stage overwrites its tables from the previous stage, so an interrupted job can be rerun.
    """
    report = ingest_api(landing_folder, warehouse, loaded_at, uploads, landed_before)
    warehouse.extract.replace(refine(warehouse, countries, notes, policy))
    return report


def rebuild_gold(warehouse: Warehouse, policy: Policy = DEFAULT_POLICY) -> None:
    """Rebuild Gold, the extract and the quarantine table from an existing warehouse's Bronze.

    The stored countries and notes are unchanged. Views are not re-registered, because they always
    resolve to the current table versions.
    """

    def replace_gold_and_extract() -> None:
        gold = replace_gold(
            warehouse,
            _read_silver_totals(warehouse),
            warehouse.countries.read(),
            policy,
        )
        warehouse.extract.replace(gold)

    run_concurrently(
        warehouse.spark, [replace_gold_and_extract, partial(check_bronze, warehouse)]
    )


def restore(
    warehouse: Warehouse,
    as_of: datetime,
    loaded_at: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Restore the API Bronze tables, even if missing, to a point in time and rebuild Gold.

    Records are read from the archive, which is not modified: restoring to a time after the latest
    pull undoes the rollback, and an interrupted job can be rerun. The file log is also unchanged,
    so later loads do not re-ingest rolled-back files and only update a feed when a newer file lands.
    """
    if not warehouse.archive.index.exists():
        raise FileNotFoundError(f"there is no archive under {warehouse.root}")
    records = warehouse.archive.read_as_of(as_of)

    def restore_bronze(dataset: Dataset) -> None:
        bronze_df = to_bronze_rows(
            records.where(col("dataset") == dataset.name), loaded_at
        )
        warehouse.bronze[API, dataset].replace(bronze_df)

    run_concurrently(
        warehouse.spark, [partial(restore_bronze, dataset) for dataset in DATASETS]
    )
    rebuild_gold(warehouse, policy)


def _read_silver_totals(warehouse: Warehouse) -> DataFrame:
    """Return the Silver totals without labels, which Gold does not use."""
    return typed_observations(warehouse.bronze[API, TOTALS].read(), TOTALS)
