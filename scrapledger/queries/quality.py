"""Data quality checks and profiling for the loaded tables and their accompanying notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrapledger.datasets import DATASETS, DETAIL, TOTALS
from scrapledger.operators import notes, profiling, quality, silver
from scrapledger.operators.frames import union_datasets, union_tables
from scrapledger.operators.gold import screen_anomalies
from scrapledger.plans import gates
from scrapledger.queries.layers import Layers


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct keys per table; ``plans.gates.check_unique`` fails on duplicates."""
    layers = Layers(spark, data_dir)
    observations = {
        name: (df, dataset.key)
        for name, (df, dataset) in layers.bronze_tables().items()
    }
    lookups = {
        "code_reference": (layers.codes(), ["codelist_id", "code"]),
        "countries": (layers.table("countries"), ["geo"]),
        "anomaly_notes": (layers.table("anomaly_notes"), ["iso_code", "ref_year"]),
    }
    return gates.compute_key_counts(observations | lookups)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observation keys and flag those whose rows conflict."""
    tables = Layers(spark, data_dir).bronze_tables().items()
    duplicates = {
        name: quality.duplicate_keys(df, dataset.key) for name, (df, dataset) in tables
    }
    metric_columns = ("n_rows", "n_variants", "is_conflict")
    return union_tables(duplicates, "table_name").select(
        "table_name", *DETAIL.key, *metric_columns
    )


def row_count_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts across loads and layers to detect dropped rows and join fan-out."""
    layers, pairs = Layers(spark, data_dir), {}
    for dataset, bronze_df in layers.api_tables().items():
        silver_df = silver.silver_table(
            bronze_df, dataset, layers.table("countries"), layers.codes()
        )
        pairs[f"{dataset.name}_loads"] = (layers.export(dataset), bronze_df)
        pairs[f"{dataset.name}_silver"] = (
            bronze_df.where(silver.has_area_and_year()),
            silver_df,
        )
    pairs["gold"] = (
        layers.typed(TOTALS).select("geo", "year").distinct(),
        layers.gold(),
    )
    return quality.row_count_parity(pairs)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and blanks in each column of the four Bronze tables."""
    tables = Layers(spark, data_dir).bronze_tables().items()
    return union_tables(
        {name: quality.null_profile(df) for name, (df, _) in tables}, "table_name"
    )


def flag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with each observation flag per dataset, area and year."""
    layers = Layers(spark, data_dir)
    return union_datasets(lambda dataset: quality.flag_profile(layers.typed(dataset)))


def unmapped_geos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find geo codes missing from the country table. They appear in Gold but not in reports."""
    layers = Layers(spark, data_dir)
    countries = layers.table("countries")
    return union_datasets(
        lambda dataset: quality.unmapped_geos(layers.api(dataset), countries)
    )


def unresolved_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes used in observations that have no label in the code lists."""
    layers = Layers(spark, data_dir)
    codes = layers.table("code_lists")
    return union_datasets(
        lambda dataset: quality.unresolved_labels(layers.api(dataset), dataset, codes)
    )


def label_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each code's resolved label exactly matches its label in the manual export."""
    layers = Layers(spark, data_dir)
    exports = {dataset: layers.export(dataset) for dataset in DATASETS}
    return quality.label_parity(exports, layers.codes())


def claim_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each figure quoted in a draft note with the actual rate."""
    layers = Layers(spark, data_dir)
    return notes.claim_check(layers.table("quoted_figures"), layers.panel())


def claim_source_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year, rate or aggregate that each misquoted figure may have come from."""
    layers = Layers(spark, data_dir)
    return notes.find_claim_sources(
        layers.table("quoted_figures"), layers.panel(), layers.table("countries")
    )


def note_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each anomaly note still matches a country-year flagged as anomalous."""
    layers = Layers(spark, data_dir)
    screened = screen_anomalies(layers.panel())
    return notes.note_audit(
        layers.table("anomaly_notes"), screened, layers.table("countries")
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct area and series counts for each dataset, per year and overall."""
    layers = Layers(spark, data_dir)
    return union_datasets(
        lambda dataset: profiling.approx_cardinality(layers.api(dataset), dataset)
    )


def approx_tonnage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tonnage quantiles per year and operation, as plausibility bounds for new values."""
    return profiling.approx_tonnage_quantiles(Layers(spark, data_dir).typed(DETAIL))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Draw a reproducible random sample of five detail observations per area for manual review."""
    return profiling.audit_sample(
        Layers(spark, data_dir).api(DETAIL), DETAIL, seed=seed
    )
