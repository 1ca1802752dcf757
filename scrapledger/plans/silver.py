"""Publish Silver to the catalog: the stored country table and three views."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from scrapledger.datasets import API, DATASETS, DETAIL, Dataset
from scrapledger.operators import silver
from scrapledger.operators.frames import union_datasets, union_tables
from scrapledger.plans import gates
from scrapledger.session import run_concurrently
from scrapledger.sources import catalog
from scrapledger.sources.warehouse import COUNTRY_TABLE, GOLD_TABLE, Warehouse

CODE_VIEW = "code_reference"


def view_name(dataset: Dataset) -> str:
    """Return the name of a dataset's Silver view."""
    return f"silver_{dataset.name}"


def build_silver(
    warehouse: Warehouse, countries: DataFrame, strict: bool = False
) -> None:
    """Run :func:`prepare_silver` and register the views."""
    prepare_silver(warehouse, countries, strict)
    register_views(warehouse)


def prepare_silver(
    warehouse: Warehouse, countries: DataFrame, strict: bool = False
) -> None:
    """Validate Bronze, quarantine rejected rows and write the country table.

    Duplicate lookup keys and invalid periods are reported; in strict mode they fail the job.
    """
    if not warehouse.code_lists.exists():
        warehouse.code_lists.replace(warehouse.code_lists.read())
    lookup_step = partial(
        store_countries, warehouse, countries, warehouse.code_lists.read(), strict
    )
    run_concurrently(
        warehouse.spark, [partial(check_bronze, warehouse, strict), lookup_step]
    )


def check_bronze(warehouse: Warehouse, strict: bool = False) -> None:
    """Rebuild the quarantine table from Bronze and report the rows excluded from Silver."""
    bronze = {dataset: warehouse.bronze[API, dataset].read() for dataset in DATASETS}
    gates.check_rejects(_collect_rejects(bronze), warehouse.quarantine.replace, strict)


def store_countries(
    warehouse: Warehouse,
    countries: DataFrame,
    code_lists: DataFrame,
    strict: bool = False,
) -> None:
    """Check both lookup tables for duplicate keys, then overwrite the country table."""
    codes = silver.code_reference(code_lists)
    lookups = {
        COUNTRY_TABLE: (countries, ["geo"]),
        CODE_VIEW: (codes, ["codelist_id", "code"]),
    }
    gates.check_lookups(lookups, strict)
    warehouse.countries.replace(countries)


def register_views(warehouse: Warehouse) -> None:
    """Register an existing warehouse's Silver and Gold in the catalog without writing any tables.

    The views resolve each table's current version at query time, so they reflect all later loads
    from any session, database or process.
    """
    catalog.create_database(
        warehouse.spark, warehouse.database, f"{warehouse.root}/catalog"
    )
    bronze = {
        dataset: f"({warehouse.bronze[API, dataset].as_sql()})" for dataset in DATASETS
    }
    steps = [
        partial(publish_silver, warehouse, bronze, f"({warehouse.code_lists.as_sql()})")
    ]
    if warehouse.gold.exists():
        steps.append(partial(warehouse.publish, warehouse.gold, GOLD_TABLE))
    run_concurrently(warehouse.spark, steps)


def publish_silver(
    warehouse: Warehouse, bronze: Mapping[Dataset, str], code_lists: str
) -> None:
    """Publish the stored country table and the views over the given SQL table expressions."""
    spark, (countries, codes) = warehouse.spark, map(
        warehouse.name_of, (COUNTRY_TABLE, CODE_VIEW)
    )
    lookup_steps = [
        partial(warehouse.publish, warehouse.countries, COUNTRY_TABLE),
        partial(
            catalog.publish_view, spark, codes, silver.code_reference_sql(code_lists)
        ),
    ]
    run_concurrently(spark, lookup_steps)

    def publish_dataset(dataset: Dataset) -> None:
        statement = silver.silver_table_sql(bronze[dataset], dataset, countries, codes)
        catalog.publish_view(spark, warehouse.name_of(view_name(dataset)), statement)
        # A temp view with the same name would shadow the catalog view.
        spark.catalog.dropTempView(view_name(dataset))

    run_concurrently(spark, [partial(publish_dataset, dataset) for dataset in bronze])


def publish_session_view(
    bronze: DataFrame,
    dataset: Dataset,
    countries: DataFrame,
    codes: DataFrame,
    strict: bool = False,
    measured: bool = True,
) -> DataFrame:
    """Register a Silver temp view over the given Bronze rows and report the rows it excludes."""
    steps = [
        partial(gates.check_periods, bronze, dataset, strict),
        partial(
            silver.silver_table, bronze, dataset, countries, codes, measured=measured
        ),
    ]
    _, view = run_concurrently(bronze.sparkSession, steps)
    view.createOrReplaceTempView(view_name(dataset))
    return view


def quarantine_rejects(
    warehouse: Warehouse, bronze: Mapping[Dataset, DataFrame]
) -> DataFrame:
    """Overwrite the quarantine table with the rows from both datasets that fail type conversion."""
    return warehouse.quarantine.replace(_collect_rejects(bronze))


def silver_inventory(warehouse: Warehouse) -> DataFrame:
    """Query each published Silver object by name and return its type and size."""
    spark = warehouse.spark

    def describe(name: str) -> DataFrame:
        df = spark.table(name)
        n_geos = (
            count_distinct("geo") if "geo" in df.columns else lit(None).cast("bigint")
        )
        return df.agg(
            lit(catalog.get_table_type(spark, name)).alias("object_kind"),
            count("*").alias("n_rows"),
            lit(len(df.columns)).alias("n_columns"),
            n_geos.alias("n_geos"),
        )

    names = [COUNTRY_TABLE, CODE_VIEW, *map(view_name, DATASETS)]
    summaries = run_concurrently(
        spark, [partial(describe, warehouse.name_of(name)) for name in names]
    )
    return union_tables(dict(zip(names, summaries, strict=True)), "object_name")


def _collect_rejects(bronze: Mapping[Dataset, DataFrame]) -> DataFrame:
    rejects = union_datasets(
        lambda dataset: silver.rejected_observations(bronze[dataset], dataset)
    )
    return rejects.select(
        "dataset", "reason", *DETAIL.key, "obs_value", "obs_flag", "source_uri"
    )
