"""Predict the cause of an anomalous rate from analyst reviews of similar anomalies.

An anomaly's pattern describes the rate movement in its own, previous and next year. Reviewed causes
are counted per pattern, and rare patterns are smoothed towards all cases with the same movement.
A row's own label is excluded from its suggestion, so comparing them gives leave-one-out accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    lower,
    struct,
    trim,
    when,
)

from scrapledger.operators.gold import (
    area_history_window,
    filter_countries,
    screen_anomalies,
)
from scrapledger.policy import DEFAULT_POLICY, RATES, Policy
from scrapledger.session import materialize

CAUSES = (
    "stockpiling",
    "backlog_clearing",
    "double_counting",
    "reporting_error",
    "return_to_normal",
)
PATTERN_COLUMNS = ("move", "move_before", "move_after", "both_rates")

# Pseudo-count given to the broader estimate when smoothing the movement and pattern counts.
_PRIOR_WEIGHT = 2


def suggest_causes(
    panel: DataFrame, reviews: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each anomalous country-year's pattern, most likely cause and any ``reviewed_cause``.

    Reviewed causes are matched case-insensitively, and unknown causes are ignored.
    """
    normalized_cause = lower(trim("cause"))
    valid_reviews = reviews.where(normalized_cause.isin(*CAUSES)).withColumnRenamed(
        "ref_year", "year"
    )
    labels = valid_reviews.groupBy("iso_code", "year").agg(
        F.min(normalized_cause).alias("reviewed_cause")
    )
    anomalies = materialize(
        _extract_anomaly_patterns(panel, policy).join(
            labels, ["iso_code", "year"], "left"
        )
    )

    # Safe to broadcast: both tables have at most one row per combination of a few fixed categories.
    cause_counts = struct(
        *(count_if(col("reviewed_cause") == cause).alias(cause) for cause in CAUSES)
    )
    movement_counts = broadcast(
        anomalies.groupBy("move").agg(cause_counts.alias("of_move"))
    )
    pattern_counts = broadcast(
        anomalies.groupBy(*PATTERN_COLUMNS).agg(cause_counts.alias("of_shape"))
    )
    candidates = [
        struct(
            _smoothed_probability(cause).alias("probability"),
            lit(cause).alias("suggested_cause"),
        )
        for cause in CAUSES
    ]
    with_counts = anomalies.join(movement_counts, "move").join(
        pattern_counts, list(PATTERN_COLUMNS)
    )
    return with_counts.withColumn("best", greatest(*candidates)).select(
        "geo",
        "year",
        *PATTERN_COLUMNS,
        "best.suggested_cause",
        "best.probability",
        "reviewed_cause",
    )


def held_out_accuracy(suggestions: DataFrame) -> float | None:
    """Return the fraction of reviewed cases that :func:`suggest_causes` predicts correctly."""
    is_correct = col("suggested_cause") == col("reviewed_cause")
    return suggestions.agg(avg(is_correct.cast("double"))).first()[0]


def _extract_anomaly_patterns(panel: DataFrame, policy: Policy) -> DataFrame:
    changes = [col(rate) - col(f"prev_{rate}") for rate in RATES]
    movement = (
        when(least(*changes) < -policy.swing_limit, "drop")
        .when(col("over_ceiling"), "above_ceiling")
        .when(col("large_swing"), "rise")
        .otherwise("calm")
    )
    magnitudes = [F.abs(change) for change in changes]
    patterns = screen_anomalies(filter_countries(panel), policy).select(
        "geo",
        "iso_code",
        "year",
        movement.alias("move"),
        lag(movement, default="none").over(area_history_window()).alias("move_before"),
        lead(movement, default="none").over(area_history_window()).alias("move_after"),
        (2 * least(*magnitudes) > greatest(*magnitudes))
        .eqNullSafe(True)
        .alias("both_rates"),
    )
    return patterns.where(col("move") != "calm")


def _smoothed_probability(cause: str) -> Column:
    """Update a uniform prior with the leave-one-out counts per movement, then per pattern."""
    own_label = col("reviewed_cause")
    probability = lit(1 / len(CAUSES))
    for counts in map(col, ("of_move", "of_shape")):
        cause_count = counts[cause] - own_label.eqNullSafe(cause).cast("int")
        n_cases = sum(counts[label] for label in CAUSES) - own_label.isNotNull().cast(
            "int"
        )
        probability = (cause_count + _PRIOR_WEIGHT * probability) / (
            n_cases + _PRIOR_WEIGHT
        )
    return F.round(probability, 6)
