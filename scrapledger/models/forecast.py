"""Forecast next year's recycling rate and the risk of missing the target.

A country's level is the rolling median of its recent rates, which is robust to a single outlier. A
linear model, trained across all countries, corrects that level for drift and recent deviations.
Both jobs are backtests: they hold out the latest year and train on the years before it.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    lag,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    when,
)

from scrapledger.operators.gold import area_history_window, filter_countries
from scrapledger.policy import DEFAULT_POLICY, Policy
from scrapledger.session import materialize

LEVEL_YEARS = 5
DEVIATION_YEARS = 3

# A rate more than this many percentage points from the level is an outlier; its deviation feature
# is set to zero.
OUTLIER_THRESHOLD = 7.5

# Huber loss is quadratic for errors up to this many percentage points and linear beyond.
HUBER_DELTA = 1.0
_IRLS_ITERATIONS = 3

# Errors are binned uniformly on an asinh scale: bins are 0.05 points wide near zero and about 5% of
# the error further out. Fewer than 30,000 bins cover all finite doubles.
_ERROR_BIN_WIDTH = 0.05


def rate_forecast(gold: DataFrame) -> DataFrame:
    """Return each country's actual, baseline (last known) and predicted rate in the latest year."""
    _, test_df = _backtest(gold)
    return test_df.select(
        "geo", "year", "actual_rate", "baseline_rate", "predicted_rate"
    )


def target_miss_risk(gold: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Estimate each country's probability of missing the recycling target in the latest year.

    The probability is the fraction of historical forecast errors, including outliers, that would
    put this forecast below the target.
    """
    train_df, test_df = _backtest(gold)
    predicted = col("predicted_rate")
    histogram = dict(
        train_df.groupBy(_step(col("actual_rate") - predicted)).count().collect()
    )
    bins = range(min(histogram, default=0), max(histogram, default=0) + 1)
    cumulative_counts = list(
        accumulate((histogram.get(bin_id, 0) for bin_id in bins), initial=0)
    )

    # Add one zero-error pseudo-observation so the probability is defined without training data.
    margin = policy.recycling_target - predicted
    n_bins_below = least(greatest(_step(margin) - bins.start, lit(0)), lit(len(bins)))
    n_below = get(_bigint_array_literal(cumulative_counts), n_bins_below) + (
        margin > 0
    ).cast("int")
    return test_df.select(
        "geo",
        "year",
        (col("actual_rate") < policy.recycling_target).alias("missed"),
        (n_below / (cumulative_counts[-1] + 1)).alias("miss_probability"),
    )


def forecast_errors(forecast: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error of a :func:`rate_forecast` result and of its baseline."""
    errors = [
        avg(F.abs(col(column) - col("actual_rate"))).alias(name)
        for name, column in (("model", "predicted_rate"), ("baseline", "baseline_rate"))
    ]
    return forecast.agg(*errors).first().asDict()


def brier_score(risk: DataFrame) -> float | None:
    """Return the mean squared error of the probabilities from :func:`target_miss_risk`."""
    error = col("miss_probability") - col("missed").cast("double")
    return risk.agg(avg(error * error)).first()[0]


def _backtest(gold: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training (earlier years) and test (latest year) sets with ``predicted_rate``."""
    rates = materialize(filter_countries(gold).select("geo", "year", "recycling_rate"))
    test_year = lit(rates.agg(F.max("year")).first()[0])
    examples = materialize(_build_examples(rates.dropna()))
    correction = _fit_correction(examples.where(col("year") < test_year))
    predictions = examples.withColumn("predicted_rate", col("level") + correction)
    return predictions.where(col("year") < test_year), predictions.where(
        col("year") == test_year
    )


def _build_examples(rates: DataFrame) -> DataFrame:
    """Build one example per rate that has a history, with features from earlier years only."""
    history_window = area_history_window()
    recent_window = history_window.rowsBetween(-LEVEL_YEARS, -1)
    sorted_rates = sort_array(collect_list("recycling_rate").over(recent_window))
    lower, upper = (
        get(sorted_rates, shiftright(size(sorted_rates) - offset, 1))
        for offset in (1, 0)
    )
    level = lower / 2 + upper / 2

    def lagged_deviation(years_back: int) -> Column:
        deviation = lag("recycling_rate", years_back).over(history_window) - level
        return when(F.abs(deviation) <= OUTLIER_THRESHOLD, deviation).otherwise(0.0)

    level_age = col("year") - avg("year").over(recent_window)
    features = array(level_age, *map(lagged_deviation, range(1, DEVIATION_YEARS + 1)))
    return rates.select(
        "geo",
        "year",
        col("recycling_rate").alias("actual_rate"),
        lag("recycling_rate").over(history_window).alias("baseline_rate"),
        level.alias("level"),
        features.alias("features"),
    ).dropna(subset="baseline_rate")


def _fit_correction(examples: DataFrame) -> Column:
    """Regress ``actual_rate - level`` on ``features`` and return the fit as a column expression.

    All examples are used. Huber loss, minimised by iteratively reweighted least squares (IRLS),
    keeps outliers from dominating the fit.
    """
    label = col("actual_rate") - col("level")
    correction = lit(0.0)
    for _ in range(0 if examples.isEmpty() else _IRLS_ITERATIONS):
        weight = HUBER_DELTA / greatest(F.abs(label - correction), lit(HUBER_DELTA))
        train_df = examples.select(label, array_to_vector(col("features")), weight)
        regression = LinearRegression(
            solver="normal", regParam=0.01, weightCol="weight"
        )
        model = regression.fit(train_df.toDF("label", "features", "weight"))
        # Round to six decimals so floating-point summation order across tasks doesn't affect reruns.
        terms = [
            round(float(coefficient), 6) * col("features")[index]
            for index, coefficient in enumerate(model.coefficients.toArray())
        ]
        correction = sum(terms, lit(round(model.intercept, 6)))
    return correction


def _step(error: Column) -> Column:
    """Return the histogram bin index for an error in percentage points."""
    return F.round(asinh(error) / _ERROR_BIN_WIDTH).cast("int")


def _bigint_array_literal(values: list[int]) -> Column:
    # Parsing a single JSON literal avoids a JVM call for each of potentially a thousand elements.
    return from_json(lit(str(values)), "array<bigint>")
