"""Input table schemas and a reader for the directory that contains the tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from scrapledger.datasets import API, DATASETS, DETAIL, EXPORT, TOTALS, Dataset


def text_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in columns)


_LINEAGE_SCHEMA = "source_uri string, loaded_at timestamp"

SCHEMAS = {
    "totals_api": f"{text_schema(TOTALS.api_columns)}, {_LINEAGE_SCHEMA}",
    "detail_api": f"{text_schema(DETAIL.api_columns)}, {_LINEAGE_SCHEMA}",
    "totals_export": f"{text_schema(TOTALS.export_columns)}, {_LINEAGE_SCHEMA}",
    "detail_export": f"{text_schema(DETAIL.export_columns)}, {_LINEAGE_SCHEMA}",
    "totals_pulls": f"{text_schema(TOTALS.api_columns)}, pulled_at timestamp, loaded_at timestamp",
    "landed_files": (
        "file_id bigint, route string, dataset string, feed string, source_uri string, "
        "pulled_at timestamp, landed_at timestamp, http_status int, content_type string, "
        "body string"
    ),
    "structure_docs": "doc_id bigint, dataflow string, fetched_at timestamp, body string",
    "code_lists": (
        "codelist_id string, component_id string, code string, label string, loaded_at timestamp"
    ),
    "countries": (
        "geo string, iso_code string, country_name string, is_member boolean, is_aggregate boolean"
    ),
    "anomaly_notes": "iso_code string, ref_year bigint, cause_note string",
    "quoted_figures": (
        "claim_id bigint, geo string, ref_year bigint, rate_name string, quoted_value double"
    ),
    "anomaly_reviews": "iso_code string, ref_year bigint, cause string",
    "waste_tree": "code string, parent_code string",
    "detail_nested": f"{text_schema(DETAIL.api_columns)}, {_LINEAGE_SCHEMA}",
    "bulk_files": (
        "file_id bigint, dataset string, feed string, source_uri string, pulled_at timestamp, "
        "n_blocks int"
    ),
    "bulk_blocks": "file_id bigint, block_no int, body string",
}


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet using the declared schema of the given input table."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


class InputTables:
    """Reader for the input tables in a data directory, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read a table using its declared schema."""
        return read_table(self.spark, self.path(table_name), table_name)

    def api(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's Bronze rows from the automated API load."""
        return self.table(f"{dataset.name}_{API}")

    def export(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's Bronze rows from the manual, labelled export."""
        return self.table(f"{dataset.name}_{EXPORT}")

    def bronze_tables(self) -> dict[str, tuple[DataFrame, Dataset]]:
        """Return the four Bronze observation tables and their datasets, keyed by table name."""
        return {
            f"{dataset.name}_{route}": (self.table(f"{dataset.name}_{route}"), dataset)
            for dataset in DATASETS
            for route in (API, EXPORT)
        }
