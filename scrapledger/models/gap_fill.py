"""Impute missing and anomalous years with a two-way (country and year) fixed-effects model."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    avg,
    col,
    collect_list,
    count,
    element_at,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    size,
    struct,
    transform,
    try_element_at,
)

from scrapledger.operators.gold import filter_non_anomalous
from scrapledger.session import materialize


def panel_gap_fill(gold: DataFrame) -> DataFrame:
    """Fit rate = country level + year effect by least squares, for every country and year.

    The fit uses only non-anomalous country-years. Given the year effects, a country's level is its
    mean residual, so the solution is exact after one pass and needs no iteration.
    """
    rates_by_year = map_from_entries(collect_list(struct("year", "recycling_rate")))
    histories = materialize(
        filter_non_anomalous(gold)
        .groupBy("geo")
        .agg(rates_by_year.alias("rates"), avg("recycling_rate").alias("mean_rate"))
    )
    years, effects = _solve_year_effects(histories)
    effects_by_year = map_from_arrays(
        lit(years).cast("array<bigint>"), lit(effects).cast("array<double>")
    )

    effect_sum = aggregate(
        map_keys("rates"),
        lit(0.0),
        lambda acc, year: acc + element_at(effects_by_year, year),
    )
    level = col("mean_rate") - effect_sum / size("rates")
    observed_rate = try_element_at("rates", "year")
    return (
        histories.withColumn("level", level)
        .select("*", explode(effects_by_year).alias("year", "effect"))
        .select(
            "geo",
            "year",
            observed_rate.alias("observed_rate"),
            (col("level") + col("effect")).alias("fitted_rate"),
            observed_rate.isNull().alias("is_filled"),
        )
    )


def _solve_year_effects(histories: DataFrame) -> tuple[list[int], list[float]]:
    """Solve the normal equations for the year effects after eliminating the country levels.

    Spark aggregates the equations over all countries, leaving one equation and unknown per year.
    """
    observations = histories.select("*", explode("rates").alias("year", "rate"))
    years = sorted(row.year for row in observations.select("year").distinct().collect())
    if not years:
        return [], []

    # Each year's weight in a country's mean: 1/n for its n observed years, else 0.
    weights = transform(
        lit(years).cast("array<bigint>"),
        lambda year: array_contains(map_keys("rates"), year).cast("double")
        / size("rates"),
    )
    equations = (
        histories.withColumn("weights", array_to_vector(weights))
        .select("weights", "mean_rate", explode("rates").alias("year", "rate"))
        .groupBy("year")
        .agg(
            count("*").alias("n_cells"),
            Summarizer.sum(col("weights")).alias("shared"),
            F.sum(col("rate") - col("mean_rate")).alias("excess"),
        )
        .collect()
    )
    equations.sort(key=lambda row: row.year)
    matrix = np.diag([row.n_cells for row in equations]) - np.array(
        [row.shared.toArray() for row in equations]
    )
    # Levels and effects are identified only up to a constant, so take the minimum-norm solution.
    effects, *_ = np.linalg.lstsq(
        matrix, [row.excess for row in equations], rcond=1e-12
    )
    return years, effects.tolist()
