"""The Silver layer: typed and labelled observations, and the rows that fail type conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrapledger.datasets import (
    API,
    DATASETS,
    DETAIL,
    FLAG,
    OPERATION,
    TOTALS,
    UNIT,
    WASTE,
    Dataset,
)
from scrapledger.operators.frames import union_datasets
from scrapledger.plans import gates, silver
from scrapledger.queries.layers import Layers
from scrapledger.session import work_folder
from scrapledger.sources import catalog, folders
from scrapledger.sources.warehouse import Warehouse


def silver_build(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Publish the country table and the three Silver views, and return the size of each."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, work_folder(spark, "silver"))

    def table_files_sql(table: str) -> str:
        return catalog.files_sql(folders.qualify_path(spark, layers.path(table)))

    silver.store_countries(
        warehouse, layers.table("countries"), layers.table("code_lists"), strict
    )
    bronze_relations = {
        dataset: table_files_sql(f"{dataset.name}_{API}") for dataset in DATASETS
    }
    silver.publish_silver(warehouse, bronze_relations, table_files_sql("code_lists"))
    return silver.silver_inventory(warehouse)


def silver_totals(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Publish and return the typed totals with countries, labels and decoded flags."""
    return _publish_view(Layers(spark, data_dir), TOTALS, strict)


def silver_detail(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Publish and return the typed, labelled tonnage per category, flagging exported vehicles."""
    return _publish_view(Layers(spark, data_dir), DETAIL, strict)


def code_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct codes and labels, and report codes that have multiple labels."""
    codes_df = Layers(spark, data_dir).codes()
    gates.check_labels(codes_df)
    return codes_df


def typed_observations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the renamed and typed observations of both datasets, and report invalid periods."""
    layers = Layers(spark, data_dir)
    for dataset, bronze_df in layers.api_tables().items():
        gates.check_periods(bronze_df, dataset, strict)
    code_columns = (OPERATION.code, WASTE.code, UNIT.code)
    return union_datasets(layers.typed).select(
        "dataset", "geo", "year", *code_columns, "obs_value", FLAG.code
    )


def rejected_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the rows whose period or value cannot be parsed."""
    warehouse = Warehouse.for_one_run(spark, "quarantine")
    return silver.quarantine_rejects(warehouse, Layers(spark, data_dir).api_tables())


def _publish_view(layers: Layers, dataset: Dataset, strict: bool) -> DataFrame:
    countries_df = layers.table("countries")
    return silver.publish_session_view(
        layers.api(dataset), dataset, countries_df, layers.codes(), strict
    )
