"""Run recurring ingestion into a warehouse, retaining one copy of each table and a run log."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from scrapledger.datasets import API, DATASETS, Dataset
from scrapledger.functions.times import utc_timestamp_literal
from scrapledger.plans import retention
from scrapledger.plans.bronze import FileChanges, LoadReport, ingest_api
from scrapledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_COUNTS = (
    *FileChanges._fields,
    "n_rows",
    "n_fresh_rows",
    "n_archived_rows",
    "n_stored_rows",
)

_RUN_SCHEMA = pa.schema(
    {
        "run_no": pa.int32(),
        "dataset": pa.string(),
        "loaded_at": pa.timestamp("us", UTC),
        **dict.fromkeys(RUN_COUNTS, pa.int64()),
        "passed": pa.bool_(),
        "error": pa.string(),
    }
)


def run_ingest(
    landing_folder: str,
    warehouse: Warehouse,
    loaded_at: datetime,
    uploads: bool = True,
    landed_before: datetime | None = None,
) -> LoadReport:
    """Ingest new API files, vacuum the superseded rows and log the run.

    Runs that share a warehouse instance retain one copy of each table and clean up after any of
    them that was interrupted. Folders written by earlier processes are kept, and their count is
    logged. A run that raises an exception is logged with the error and no counts.
    """
    try:
        report = ingest_api(
            landing_folder, warehouse, loaded_at, uploads, landed_before
        )
        if unowned_paths := retention.vacuum_written_tables(warehouse):
            log.warning(
                "%d folders of earlier programs can go; see list-superseded",
                len(unowned_paths),
            )
        outcomes = {
            dataset: {
                **changes._asdict(),
                **_get_row_counts(warehouse, dataset, loaded_at),
                "passed": not changes.n_bad_files and not report.structure_errors,
            }
            for dataset, changes in report.changes.items()
        }
    except Exception as error:
        failure = {"passed": False, "error": f"{type(error).__name__}: {error}"}
        _log_run(warehouse, loaded_at, dict.fromkeys(DATASETS, failure))
        raise
    _log_run(warehouse, loaded_at, outcomes)
    return report


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Return the file changes and end-of-run row counts for each run and dataset."""
    return warehouse.audit("ingest_runs").read()


def _get_row_counts(
    warehouse: Warehouse, dataset: Dataset, loaded_at: datetime
) -> dict[str, int]:
    table = warehouse.bronze[API, dataset]
    is_fresh = col("loaded_at") == utc_timestamp_literal(loaded_at)
    n_rows, n_fresh_rows = table.read().agg(count("*"), count_if(is_fresh)).first()
    archive_index = warehouse.archive.index.read().where(col("dataset") == dataset.name)
    return {
        "n_rows": n_rows,
        "n_fresh_rows": n_fresh_rows,
        "n_archived_rows": archive_index.agg(F.sum("n_rows")).first()[0] or 0,
        "n_stored_rows": retention.count_stored_rows(table),
    }


def _log_run(
    warehouse: Warehouse, loaded_at: datetime, outcomes: dict[Dataset, dict]
) -> None:
    table = warehouse.audit("ingest_runs")
    run_no = 1 + (table.read().agg(F.max("run_no")).first()[0] if table.exists() else 0)
    run_metadata = {"run_no": run_no, "loaded_at": loaded_at}
    rows = [
        {**run_metadata, "dataset": dataset.name, **outcome}
        for dataset, outcome in outcomes.items()
    ]
    entries = warehouse.spark.createDataFrame(pa.Table.from_pylist(rows, _RUN_SCHEMA))
    table.append(entries.coalesce(1))
