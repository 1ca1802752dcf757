"""Table and view registration in the Spark catalog, which all sessions of an application share."""

from __future__ import annotations

from pyspark.sql import SparkSession

from scrapledger.sources import folders

TABLE, VIEW = "table", "view"

# Table property that records the storage location of a published table.
_STORED_AT = "scrapledger.storedAt"


def files_sql(location: str, file_format: str = "parquet") -> str:
    """Return a path-based SQL table reference. Its files are listed again on every query."""
    return f"{file_format}.`{location.replace('`', '``')}`"


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create a database if it does not exist."""
    if not spark.catalog.databaseExists(f"`{name}`"):
        location = quote_literal(folders.qualify_path(spark, folder))
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {location}")


def publish_view(spark: SparkSession, name: str, statement: str) -> None:
    """Create or replace a view. It is planned at query time, so it reads the current files."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {statement}")


def publish_table(
    spark: SparkSession, name: str, statement: str, location: str
) -> None:
    """Register a stored table in the catalog, using a statement that selects its current version.

    Each session caches the file listing of an external table and would keep returning stale rows.
    The table is therefore registered as a view, with a property that marks it as stored. Schema
    evolution lets the view pick up the new schema when the table is overwritten.
    """
    location_property = f"{quote_literal(_STORED_AT)} = {quote_literal(folders.qualify_path(spark, location))}"
    clauses = f"WITH SCHEMA EVOLUTION TBLPROPERTIES ({location_property})"
    spark.sql(f"CREATE OR REPLACE VIEW {name} {clauses} AS {statement}")


def get_table_type(spark: SparkSession, name: str) -> str:
    """Return ``TABLE`` for a stored table, even if registered as a view, and ``VIEW`` otherwise."""
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    is_physical_table = spark.catalog.getTable(name).tableType in (
        "EXTERNAL",
        "MANAGED",
    )
    return TABLE if is_physical_table or _STORED_AT in properties else VIEW
