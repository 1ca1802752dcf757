"""Data quality checks on keys, codes, labels and nulls. Each returns its findings as a DataFrame.

Observations are aggregated by code or area before they are joined to a lookup table, so the
aggregated side has one row per join key regardless of how often the key occurs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from scrapledger.datasets import FLAG, FLAG_CODES, MEASURES, Dataset
from scrapledger.functions.text import (
    normalize_code,
    is_null_or_blank,
    is_whitespace,
    year_of,
)
from scrapledger.operators.frames import union_tables
from scrapledger.operators.joins import find_unmatched_keys
from scrapledger.operators.silver import has_flag


def key_uniqueness(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row comparing the row count and distinct key count; null counts as a value."""
    per_key = df.groupBy(*key).count()
    counts = per_key.agg(
        coalesce(F.sum("count"), lit(0)).alias("n_rows"), count("*").alias("n_keys")
    )
    return counts.withColumn("is_unique", F.col("n_rows") == F.col("n_keys"))


def duplicate_keys(bronze: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find duplicate keys, distinguishing exact duplicates from rows with conflicting measures."""
    variants = bronze.groupBy(*key, *MEASURES).count()
    per_key = variants.groupBy(*key).agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_variants")
    )
    return per_key.where(F.col("n_rows") > 1).withColumn(
        "is_conflict", F.col("n_variants") > 1
    )


def row_count_parity(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Compare row counts for each named pair of tables to detect lost rows or join fan-out."""

    def count_rows(left: DataFrame, right: DataFrame) -> DataFrame:
        sides = union_tables({"left": left.select(), "right": right.select()}, "side")
        is_left = F.col("side") == "left"
        return sides.agg(
            count_if(is_left).alias("n_left"), count_if(~is_left).alias("n_right")
        )

    counts = union_tables(
        {name: count_rows(*pair) for name, pair in pairs.items()}, "check_name"
    )
    return counts.withColumn("same", F.col("n_left") == F.col("n_right"))


def null_profile(df: DataFrame) -> DataFrame:
    """Count nulls and blanks per column, and flag all-null columns, which match trivially."""
    columns = [(F.col(f"`{name}`"), dtype == "string") for name, dtype in df.dtypes]
    blank_counts = [
        count_if(is_whitespace(col)) if is_string else lit(0)
        for col, is_string in columns
    ]
    counts = df.agg(
        count("*").alias("n_rows"),
        lit(df.columns).alias("column_name"),
        array(*[count(col) for col, _ in columns]).alias("n_filled"),
        array(*blank_counts).cast("array<bigint>").alias("n_blank"),
    )
    n_rows = F.col("n_rows")
    n_non_null = F.col("n_filled")
    per_column = counts.select(
        n_rows, inline(arrays_zip("column_name", "n_filled", "n_blank"))
    )
    return per_column.select(
        "column_name",
        n_rows,
        (n_rows - n_non_null).alias("n_null"),
        "n_blank",
        ((n_rows > 0) & (n_non_null == 0)).alias("all_null"),
    )


def flag_profile(observations: DataFrame) -> DataFrame:
    """Count typed rows by flag per area and year; ``n_other`` counts unrecognized flags."""
    flag = F.col(FLAG.code)
    is_other = ~is_null_or_blank(flag) & ~flag.isin(list(FLAG_CODES.values()))
    return observations.groupBy("geo", "year").agg(
        count("*").alias("n_rows"),
        *[
            count_if(has_flag(flag_name)).alias(f"n_{flag_name}")
            for flag_name in FLAG_CODES
        ],
        count_if(is_null_or_blank(flag)).alias("n_unflagged"),
        count_if(is_other).alias("n_other"),
    )


def unmapped_geos(bronze: DataFrame, countries: DataFrame) -> DataFrame:
    """Find areas missing from the country table and suggest a match by normalized code."""
    year = year_of("time_period")
    observed = bronze.groupBy("geo").agg(
        count("*").alias("n_rows"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
    )
    normalized_geo = normalize_code(F.col("geo")).alias("folded")
    suggestions = countries.groupBy(normalized_geo).agg(
        F.min("geo").alias("suggested_geo")
    )
    unmapped = find_unmatched_keys(observed, countries, ["geo"]).select(
        "*", normalized_geo
    )
    return unmapped.join(suggestions, "folded", "left").drop("folded")


def unresolved_labels(
    bronze: DataFrame, dataset: Dataset, codes: DataFrame
) -> DataFrame:
    """Find observed codes that are missing from their code list, ignoring null or blank flags."""
    code_refs = [
        struct(
            lit(coded.codelist_id).alias("codelist_id"),
            F.col(coded.source).alias("code"),
        )
        for coded in dataset.coded
    ]
    is_blank_flag = (F.col("codelist_id") == FLAG.codelist_id) & is_null_or_blank(
        F.col("code")
    )
    code_counts = _count_distinct_row_occurrences(
        bronze.select(inline(array(*code_refs))).where(~is_blank_flag)
    )
    return find_unmatched_keys(code_counts, codes, ["codelist_id", "code"])


def label_parity(exports: Mapping[Dataset, DataFrame], codes: DataFrame) -> DataFrame:
    """Compare each inline label in the exports with every code list label for the same code."""

    def extract_inline_labels(dataset: Dataset) -> DataFrame:
        pairs = [
            struct(
                lit(coded.codelist_id).alias("codelist_id"),
                F.col(coded.source).alias("code"),
                F.col(coded.export_label).alias("inline_label"),
            )
            for coded in dataset.coded
        ]
        return exports[dataset].select(inline(array(*pairs))).dropna(subset="code")

    inline_labels = union_tables(
        {dataset.name: extract_inline_labels(dataset) for dataset in exports}, "dataset"
    )
    resolved = _count_distinct_row_occurrences(inline_labels.drop("dataset")).join(
        codes, ["codelist_id", "code"], "left"
    )
    return resolved.select(
        "codelist_id",
        "code",
        "inline_label",
        F.col("label").alias("resolved_label"),
        "n_rows",
        F.col("inline_label").eqNullSafe(F.col("label")).alias("same"),
    )


def _count_distinct_row_occurrences(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("n_rows"))
