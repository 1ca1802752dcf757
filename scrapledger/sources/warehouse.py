"""Storage paths and catalog names of the tables under an output root."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from scrapledger.datasets import API, DATASETS, EXPORT
from scrapledger.operators.landed import LANDING_KEY
from scrapledger.session import work_folder
from scrapledger.sources import catalog, folders
from scrapledger.sources.archive import PullArchive
from scrapledger.sources.extract import CsvExtract
from scrapledger.sources.inputs import SCHEMAS
from scrapledger.sources.tables import GroupedTable, Table

COUNTRY_TABLE = "country_reference"
GOLD_TABLE = "gold_country_year"
ARCHIVE_VIEW = "api_archive"


class Warehouse:
    """Registry of the tables under one output root, organized by layer.

    Tables and views are published to ``database``, which defaults to the current database.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root = str(root).rstrip("/")
        self.database = database or spark.catalog.currentDatabase()
        self.tables: dict[str, Table] = {}

        self.archive = PullArchive(spark, f"{root}/archive")
        self.tables["archive/index"] = self.archive.index
        self.file_logs = {
            route: self._table(f"audit/{route}_files", *LANDING_KEY)
            for route in (API, EXPORT)
        }
        self.header_drift = self._table("audit/header_drift", *LANDING_KEY)
        self.bronze = {
            (route, dataset): self._table(f"bronze/{dataset.name}_{route}", "feed")
            for route in (API, EXPORT)
            for dataset in DATASETS
        }
        self.code_lists = self._table(
            "bronze/code_lists", empty_schema=SCHEMAS["code_lists"]
        )
        self.merged_totals = self._table("bronze/totals_merged", "geo")

        self.countries = self._table("silver/country_reference")
        self.quarantine = self._table("silver/quarantine")
        self.revision_history = self._table("silver/revision_history")

        self.anomaly_notes = self._table("gold/anomaly_notes")
        self.gold = self._table("gold/country_year", "geo")

        self.extract = self.tables["extract"] = CsvExtract(spark, f"{root}/extract")

    @classmethod
    def for_one_run(cls, spark: SparkSession, purpose: str) -> Warehouse:
        """Create an empty warehouse in the session's shared folder, with a unique database name."""
        return cls(
            spark, work_folder(spark, purpose), f"scrapledger_{uuid.uuid4().hex}"
        )

    def name_of(self, table_name: str) -> str:
        """Return the database-qualified name of a published table or view."""
        return f"`{self.database}`.{table_name}"

    def publish(self, table: Table, name: str) -> None:
        """Register a table in the catalog; the entry reflects later writes from any writer."""
        catalog.publish_table(
            self.spark, self.name_of(name), table.as_sql(), table.path
        )

    def audit(self, name: str) -> Table:
        """Return the named audit table, which holds a job's findings."""
        return self._table(f"audit/{name}")

    def panel(self, name: str) -> Table:
        """Return the named dashboard table."""
        return self._table(f"dashboard/{name}")

    def refresh_progress(self) -> tuple[GroupedTable, Table]:
        """Return the tables tracking Gold's latest pulls and source files since its last build."""
        folder = f"gold/refreshes/{self.gold.pointer().base:08d}"
        return self._table(f"{folder}/current_pulls", "geo"), self._table(
            f"{folder}/applied_files"
        )

    def stored_tables(self) -> list[Table]:
        """List all existing batch job tables, including those written by other processes."""
        for layer in ("audit", "dashboard"):
            for name in folders.entry_names(self.spark, f"{self.root}/{layer}"):
                self._table(f"{layer}/{name}")
        tables = [*self.refresh_progress(), *self.tables.values()]
        return [table for table in dict.fromkeys(tables) if table.exists()]

    def _table(
        self, folder: str, *group_by: str, empty_schema: str | None = None
    ) -> Table:
        table_args = (self.spark, f"{self.root}/{folder}")
        table = (
            GroupedTable(*table_args, group_by)
            if group_by
            else Table(*table_args, empty_schema)
        )
        return self.tables.setdefault(folder, table)
