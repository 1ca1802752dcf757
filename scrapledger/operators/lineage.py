"""Lineage of Bronze rows: source metadata, pull reports and value conflicts between feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from scrapledger.datasets import API, DETAIL
from scrapledger.functions.text import number_of, year_of
from scrapledger.functions.times import utc_timestamp_literal
from scrapledger.operators.joins import aggregated_within
from scrapledger.operators.landed import FILE_KEY, GOOD, LANDING_KEY, mark_current
from scrapledger.operators.silver import has_area_and_year
from scrapledger.session import scratch_space, stored

# Series key: the observation key without the year.
_SERIES = ("dataset", "freq", "wst_oper", "waste", "unit", "geo")
# A task comparing feeds holds its rows in four aggregations, each with a key twice the row size.
_OVERLAP_WEIGHT = 8


def fill_missing_lineage(
    df: DataFrame, source_uri: str, loaded_at: datetime
) -> DataFrame:
    """Set source and load time on the rows that have no source, adding the columns if absent."""
    for name, dtype in (("source_uri", "string"), ("loaded_at", "timestamp")):
        if name not in df.columns:
            df = df.withColumn(name, lit(None).cast(dtype))
    has_source = col("source_uri").isNotNull()
    return df.withColumns(
        {
            "source_uri": coalesce("source_uri", lit(source_uri)),
            "loaded_at": when(has_source, col("loaded_at")).otherwise(
                utc_timestamp_literal(loaded_at)
            ),
        }
    )


def summarize_archive(records: DataFrame) -> DataFrame:
    """Count files, rows and areas per archived pull and feed, and flag each feed's latest pull."""
    pull_key = ("dataset", "pull_stamp", "feed")
    # Pre-aggregate by file and area so the two distinct counts do not run over individual records.
    per_area = records.groupBy(*pull_key, "file_id", "geo").count()
    summary = per_area.groupBy(*pull_key).agg(
        count_distinct("file_id").alias("n_files"),
        F.sum("count").alias("n_rows"),
        count_distinct("geo").alias("n_geos"),
    )
    latest_pull = F.max("pull_stamp").over(Window.partitionBy("dataset", "feed"))
    return summary.withColumn("is_newest", col("pull_stamp") == latest_pull)


def build_pull_report(
    log: DataFrame, archived: DataFrame, drift: DataFrame
) -> DataFrame:
    """Report each API file's status and ``is_current``, plus counts and drift for good files."""
    file_key = list(FILE_KEY)
    per_area = archived.groupBy(*file_key, "geo").count()
    counts = per_area.groupBy(*file_key).agg(
        F.sum("count").alias("n_rows"), count("geo").alias("n_geos")
    )
    detail_cols = ("n_rows", "n_geos", "header_matches", "missing", "extra")
    return (
        mark_current(log.select(*LANDING_KEY, "status"), among=log)
        .join(counts, file_key, "left")
        .fillna({"n_rows": 0, "n_geos": 0})
        .join(drift.where(col("baseline") == API), list(LANDING_KEY), "left")
        .withColumns(
            {name: when(col("status") == GOOD, col(name)) for name in detail_cols}
        )
        .select(
            "origin", "file_id", "dataset", "feed", "status", *detail_cols, "is_current"
        )
    )


def feed_overlap(bronze: DataFrame) -> DataFrame:
    """Find observations whose values conflict between feeds, in both datasets' Bronze rows.

    Each feed's value is the maximum of its numeric values, and comparison is null-safe. The winning
    feed has the largest value, which is the one Gold uses; ties go to the first feed by name.

    Values are shuffled once by series and compared within each partition. They are materialized
    first so that skew detection does not parse the records again.
    """
    typed_cols = {
        "waste": when(col("dataset") == DETAIL.name, col("waste")),
        "year": year_of("time_period"),
        "value": number_of("obs_value"),
    }
    observations = bronze.where(has_area_and_year()).withColumns(typed_cols)
    with scratch_space(bronze.sparkSession) as in_outer_scope:
        values = stored(
            observations.select(*_SERIES, "feed", "year", "value"), "values"
        )
        with aggregated_within(
            values, _SERIES, _find_value_conflicts, _OVERLAP_WEIGHT
        ) as overlap:
            return in_outer_scope(stored, overlap, "overlap")


def _find_value_conflicts(values: DataFrame) -> DataFrame:
    """Return one row per series and year where the maximum ``value`` differs between feeds."""
    key = (*_SERIES, "year")
    value = col("value")
    feed = col("feed")
    per_feed = values.groupBy(*key, feed).agg(F.max(value).alias("value"))
    per_key = per_feed.groupBy(*key).agg(
        count("*").alias("n_feeds"),
        sort_array(collect_list(feed)).alias("feeds"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        min_by(feed, when(value.isNotNull(), struct(-value, feed))).alias(
            "winning_feed"
        ),
        bool_or(value.isNull()).alias("has_gap"),
    )
    is_partly_null = col("has_gap") & col("max_value").isNotNull()
    return per_key.where((col("min_value") < col("max_value")) | is_partly_null).drop(
        "has_gap"
    )
