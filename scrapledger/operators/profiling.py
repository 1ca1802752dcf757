"""Profile a new load: approximate cardinality and quantiles, and a sample for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    percentile_approx,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from scrapledger.datasets import Dataset
from scrapledger.functions.numbers import null_safe_hash
from scrapledger.functions.text import is_year
from scrapledger.operators.tonnage import OPERATIONS

# Theta sketches of 2^14 entries are exact up to that count and have a standard error of 0.8%
# beyond it. Unlike HyperLogLog, their estimate does not depend on row order.
_SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def approx_cardinality(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Count rows and estimate distinct areas and series per year; a null year holds the total."""
    series_hash = null_safe_hash(name for name in dataset.key if name != "time_period")
    yearly = (
        bronze.where(is_year("time_period"))
        .groupBy(col("time_period").try_cast("bigint").alias("year"))
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg(null_safe_hash(["geo"]), _SKETCH_BITS).alias("geos"),
            theta_sketch_agg(series_hash, _SKETCH_BITS).alias("series"),
        )
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(
            f"approx_{name}"
        )
        for name in ("geos", "series")
    ]
    return yearly.rollup("year").agg(F.sum("n_rows").alias("n_rows"), *estimates)


def approx_tonnage_quantiles(detail: DataFrame) -> DataFrame:
    """Return the exact range and approximate quantiles of typed tonnage per year and operation."""
    tonnes = col("obs_value")
    quantiles = percentile_approx(tonnes, list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        detail.where(col("operation_code").isin(*OPERATIONS))
        .groupBy("year", "operation_code")
        .agg(
            count(tonnes).alias("n_values"),
            F.min(tonnes).alias("min_tonnes"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max(tonnes).alias("max_tonnes"),
        )
        .where(col("n_values") > 0)
    )


def audit_sample(
    bronze: DataFrame, dataset: Dataset, size: int = 5, seed: int = 1
) -> DataFrame:
    """Take a uniform sample of ``size`` distinct observations from each area.

    Rows are ordered by a seeded hash of their content, so the sample is independent of input order
    and partitioning. Spark keeps only ``size`` rows per area in each task before the window shuffle.
    """
    columns = [
        *(name for name in dataset.key if name != "geo"),
        "obs_value",
        "obs_flag",
    ]
    observations = bronze.select("geo", *columns).distinct()
    window = Window.partitionBy("geo").orderBy(
        null_safe_hash(["geo", *columns], seed), *columns
    )
    ranked = observations.withColumn("draw_no", row_number().over(window))
    populations = observations.groupBy("geo").agg(count("*").alias("n_population"))
    sampled = ranked.where(col("draw_no") <= size).join(populations, "geo")
    return sampled.select("geo", "draw_no", "n_population", *columns)
