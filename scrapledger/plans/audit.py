"""Pre-release data quality checks on the warehouse's published tables and views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from scrapledger.datasets import API, DATASETS, FLAG, Dataset
from scrapledger.functions.text import is_null_or_blank
from scrapledger.operators.frames import union_tables
from scrapledger.operators.quality import key_uniqueness
from scrapledger.operators.silver import has_area_and_year
from scrapledger.plans import gates
from scrapledger.plans.silver import CODE_VIEW, register_views, view_name
from scrapledger.session import materialize
from scrapledger.sources import catalog
from scrapledger.sources.warehouse import COUNTRY_TABLE, GOLD_TABLE, Warehouse

UNIQUE_KEYS = {
    COUNTRY_TABLE: ("geo",),
    CODE_VIEW: ("codelist_id", "code"),
    GOLD_TABLE: ("geo", "year"),
}


def audit_warehouse(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Audit the published tables and views by name and return one row per object and check.

    Does not rebuild tables or read landing files. Every failed check is reported; in strict mode,
    any failure also fails the job.
    """
    register_views(warehouse)
    checks = {
        name: _check_unique_key(warehouse, name, key)
        for name, key in UNIQUE_KEYS.items()
    }
    checks |= {
        view_name(dataset): _check_silver(warehouse, dataset) for dataset in DATASETS
    }
    results = materialize(
        union_tables(checks, "object_name").withColumn("passed", col("n_failed") == 0)
    )
    failed_checks = sorted(results.where(~col("passed")).collect())
    problems = [
        f"{row.object_name}: {row.n_failed} rows fail {row.check_name}"
        for row in failed_checks
    ]
    gates.report_problems(problems, strict)
    return results


def summarize_published_tables(warehouse: Warehouse) -> DataFrame:
    """Summarize the Silver observation views and Gold table per area, as read through the catalog.

    Returns the row count, latest year and sum of values (recycling rates for Gold).
    """
    value_columns = {view_name(dataset): dataset.value_column for dataset in DATASETS}

    def summarize(name: str, column: str) -> DataFrame:
        grouped = warehouse.spark.table(warehouse.name_of(name)).groupBy("geo")
        summary_df = grouped.agg(count("*"), F.max("year"), F.sum(column))
        return summary_df.toDF("geo", "n_rows", "last_year", "value_sum")

    value_columns[GOLD_TABLE] = "recycling_rate"
    return union_tables(
        {name: summarize(name, column) for name, column in value_columns.items()},
        "object_name",
    )


def _check_unique_key(warehouse: Warehouse, name: str, key: Sequence[str]) -> DataFrame:
    counts = key_uniqueness(warehouse.spark.table(warehouse.name_of(name)), key)
    return _build_check_results(
        warehouse, name, counts, {"unique_key": col("n_rows") - col("n_keys")}
    )


def _check_silver(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    silver_df = warehouse.spark.table(warehouse.name_of(view_name(dataset)))
    bronze_df = (
        warehouse.bronze[API, dataset].read().where(has_area_and_year()).select()
    )
    missing_label_conditions = [
        col(column.label).isNull() for column in dataset.coded if column != FLAG
    ]
    missing_label_conditions.append(
        col(FLAG.label).isNull() & ~is_null_or_blank(col(FLAG.code))
    )
    is_silver = col("layer") == "silver"
    counts = union_tables({"silver": silver_df, "bronze": bronze_df}, "layer").agg(
        count_if(is_silver).alias("n_rows"),
        count_if(~is_silver).alias("n_bronze"),
        count_if(is_silver & reduce(or_, missing_label_conditions)).alias("labels"),
        count_if(is_silver & col("country_name").isNull()).alias("countries"),
    )
    failure_counts = {
        "fan_out": col("n_rows") - col("n_bronze"),
        "labels": col("labels"),
        "countries": col("countries"),
    }
    return _build_check_results(warehouse, view_name(dataset), counts, failure_counts)


def _build_check_results(
    warehouse: Warehouse,
    name: str,
    counts: DataFrame,
    failure_counts: Mapping[str, Column],
) -> DataFrame:
    table_type = lit(
        catalog.get_table_type(warehouse.spark, warehouse.name_of(name))
    ).alias("object_kind")
    unpivoted_df = counts.withColumns(failure_counts).unpivot(
        "n_rows", list(failure_counts), "check_name", "n_failed"
    )
    return unpivoted_df.select("check_name", table_type, "n_rows", "n_failed")
