"""Queries that validate and ingest landed files and run the end-to-end pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from scrapledger.datasets import (
    API,
    API_FIELDS,
    DETAIL,
    EXPORT,
    EXPORT_FIELDS,
    LINEAGE_COLUMNS,
)
from scrapledger.operators import codelists, guards, landed, lineage
from scrapledger.operators.frames import union_datasets
from scrapledger.plans import bronze, recurring, refresh
from scrapledger.queries.layers import DEFAULT_LOAD_TIME
from scrapledger.session import materialize, work_folder
from scrapledger.sources.inputs import InputTables
from scrapledger.sources.landing import (
    read_landed_files,
    read_landing,
    read_structure_docs,
)
from scrapledger.sources.structure_xml import parse_structures
from scrapledger.sources.tables import Table
from scrapledger.sources.warehouse import Warehouse

# Default landing-time cutoffs for successive runs (None loads all files), and the default pull
# timestamp to restore a warehouse to.
DEFAULT_CUTOFFS = (
    datetime(2025, 7, 1, tzinfo=UTC),
    datetime(2025, 10, 1, tzinfo=UTC),
    None,
    None,
)
DEFAULT_RESTORE_POINT = datetime(2025, 9, 6, 2, 15, tzinfo=UTC)


def bronze_api_ingest(
    spark: SparkSession, data_dir: str, loaded_at: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Load the landed API files and code lists, and return the Bronze rows of both datasets."""
    warehouse = Warehouse.for_one_run(spark, "api-ingest")
    bronze.ingest_api(data_dir, warehouse, loaded_at, uploads=False)
    return _read_api_rows(warehouse)


def bulk_pull_ingest(
    spark: SparkSession, data_dir: str, loaded_at: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Load API pulls delivered as whole files or in blocks, and return the outcome of each."""
    warehouse = Warehouse.for_one_run(spark, "pull-ingest")
    bronze.ingest_pulls(data_dir, warehouse, loaded_at)
    file_log = warehouse.file_logs[API].read()
    drift = warehouse.header_drift.read()
    return lineage.build_pull_report(file_log, warehouse.archive.read(), drift)


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations with conflicting values across current feeds."""
    files = bronze.ValidatedFiles(read_landing(spark, data_dir, API))
    return lineage.feed_overlap(
        landed.parse_api_records(files.texts.where("is_current"))
    )


def bronze_export_load(
    spark: SparkSession, data_dir: str, loaded_at: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Load the landed manual exports, and return the Bronze rows of both datasets."""
    warehouse = Warehouse.for_one_run(spark, "export-load")
    bronze.load_exports(data_dir, warehouse, loaded_at)
    df = union_datasets(lambda dataset: warehouse.bronze[EXPORT, dataset].read())
    return df.select("dataset", "feed", *EXPORT_FIELDS.values(), *LINEAGE_COLUMNS)


def full_refresh(
    spark: SparkSession, data_dir: str, loaded_at: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Process landed files through Bronze, Silver and Gold, and return the published extract."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.for_one_run(spark, "full-refresh")
    countries = inputs.table("countries")
    notes = inputs.table("anomaly_notes")
    refresh.full_refresh(
        data_dir, warehouse, loaded_at, countries, notes, uploads=False
    )
    return warehouse.extract.read()


def recurring_ingest(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime | None] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Run one daily ingest per landing cutoff into the same warehouse, and return the run log."""
    warehouse = Warehouse.for_one_run(spark, "recurring")
    for day, cutoff in enumerate(cutoffs):
        loaded_at = DEFAULT_LOAD_TIME + timedelta(days=day)
        recurring.run_ingest(
            data_dir, warehouse, loaded_at, uploads=False, landed_before=cutoff
        )
    return recurring.read_run_log(warehouse).select(
        "run_no", "dataset", *recurring.RUN_COUNTS
    )


def archive_restore(
    spark: SparkSession,
    data_dir: str,
    restore_point: datetime = DEFAULT_RESTORE_POINT,
    loaded_at: datetime = DEFAULT_LOAD_TIME + timedelta(days=1),
) -> DataFrame:
    """Build a warehouse, restore the pulls as of ``restore_point``, and return its Bronze rows."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.for_one_run(spark, "restored")
    countries = inputs.table("countries")
    notes = inputs.table("anomaly_notes")
    refresh.full_refresh(
        data_dir, warehouse, DEFAULT_LOAD_TIME, countries, notes, uploads=False
    )
    reopened = Warehouse(spark, warehouse.root)
    refresh.restore(reopened, restore_point, loaded_at)
    return _read_api_rows(reopened)


def file_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's status and whether it is the source of its feed's Bronze rows."""
    status = _load_file_status(spark, data_dir)
    status = materialize(status.select(*landed.FILE_KEY, "status", "n_rows"))
    with_current_flag = landed.mark_current(status, among=status)
    return with_current_flag.select(
        "file_id", *landed.FEED_KEY, "status", "n_rows", "is_current"
    )


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ingest run's file counts by status, row count and overall pass/fail result."""
    return landed.build_run_report(_load_file_status(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's current Bronze pull, flagging feeds whose later pulls all failed."""
    return landed.feed_freshness(_load_file_status(spark, data_dir))


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length, text preview, header and record count of each landed response."""
    return landed.payload_audit(read_landed_files(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each API file's missing and extra columns relative to the export and usual headers."""
    drift = landed.header_drift(
        landed.get_file_headers(read_landed_files(spark, data_dir))
    )
    return drift.select(
        "file_id", "dataset", "baseline", "header_matches", "missing", "extra"
    )


def load_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blank payloads, structure stubs and empty code lists in the landed input."""
    structures = materialize(parse_structures(read_structure_docs(spark, data_dir)))
    structure_findings = guards.structure_findings(
        structures, codelists.build_codelist_table(structures)
    )
    return guards.find_blank_payloads(read_landed_files(spark, data_dir)).unionByName(
        structure_findings
    )


def snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each valid API file by pull timestamp, and return a summary of the archive."""
    files = bronze.ValidatedFiles(read_landing(spark, data_dir, API, uploads=False))
    archive = Warehouse.for_one_run(spark, "archive").archive
    archive.store(files.texts, files.good)
    return lineage.summarize_archive(archive.read())


def lineage_backfill(
    spark: SparkSession,
    data_dir: str,
    source_uri: str = "store://landing/backfill.csv",
    loaded_at: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Write Bronze detail rows, backfilling source and load time where the source is missing."""
    table = Table(spark, work_folder(spark, "lineage"))
    df = InputTables(spark, data_dir).api(DETAIL)
    return bronze.backfill_lineage(df, table, source_uri, loaded_at)


def _read_api_rows(warehouse: Warehouse) -> DataFrame:
    df = union_datasets(lambda dataset: warehouse.bronze[API, dataset].read())
    return df.select("dataset", "feed", *API_FIELDS.values(), *LINEAGE_COLUMNS)


def _load_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    _, status = read_landing(spark, data_dir, uploads=False).texts_and_status()
    return status
