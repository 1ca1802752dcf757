"""Suggest a cause for each undiagnosed anomaly based on similar documented anomalies.

An anomaly's features are its rate pattern and the direction of change in intake and export share.
Causes mentioned in the notes are counted per feature combination, provided they are possible for
that pattern. Small samples give noisy estimates, so each estimate is smoothed towards the
pattern-level distribution, which is in turn smoothed towards a prior favouring the usual cause.
Suggestions are leads for investigation, not confirmed findings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
)

from scrapledger.functions.numbers import safe_divide
from scrapledger.operators.gold import (
    area_history_window,
    filter_countries,
    screen_anomalies,
    with_previous_values,
)
from scrapledger.policy import DEFAULT_POLICY, DOCUMENTED, RATES, UNDIAGNOSED, Policy
from scrapledger.session import materialize

# Candidate causes, each with the regex that detects it in an anomaly note.
CAUSE_REGEXES = {
    "stockpiling": r"stockpil|piled up|held (?:\w+ )?back",
    "backlog_clearing": r"backlog|worked off|stock left",
    "intake_surge": r"bonus|premium|incentive|scrappage scheme",
    "method_change": r"method|restated",
    "double_counting": r"counted twice|double.count",
    "late_booking": r"year late|booked late|reported late",
}

# Causes that can increase or decrease a rate, with the most common listed first.
_INCREASE_CAUSES = (
    "backlog_clearing",
    "double_counting",
    "late_booking",
    "method_change",
)
_DECREASE_CAUSES = ("stockpiling", "intake_surge", "late_booking", "method_change")

# Possible causes per anomaly pattern. A return to normal inherits the previous year's cause.
POSSIBLE_CAUSES = {
    "above_ceiling": _INCREASE_CAUSES,
    "rise": _INCREASE_CAUSES,
    "back_from_peak": _INCREASE_CAUSES,
    "drop": _DECREASE_CAUSES,
    "back_from_drop": _DECREASE_CAUSES,
}

FEATURE_COLUMNS = ("pattern", "intake", "exports")

# Pseudo-count given to the broader estimate, and the prior probabilities of the possible causes.
_PRIOR_CASES = 10
_PRIOR_SHARES = (0.4, 0.2, 0.2, 0.2)

# Thresholds for labelling the relative change in tonnes and the change in export share up or down.
_INTAKE_CHANGE_THRESHOLD = 0.15
_EXPORT_CHANGE_THRESHOLD = 0.05


def suggest_causes(
    gold: DataFrame, export_shares: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per undiagnosed country-year with its features and most likely cause.

    ``n_similar`` is the number of supporting documented cases with the same features.
    """
    anomalies = materialize(_build_anomaly_features(gold, export_shares, policy))
    documented = anomalies.where(col("anomaly_type") == DOCUMENTED)
    # Safe to broadcast: both tables have at most one row per combination of a few fixed categories.
    pattern_counts = broadcast(_count_causes(documented, ["pattern"], "of_pattern"))
    feature_counts = broadcast(
        _count_causes(documented, FEATURE_COLUMNS, "of_situation")
    )

    candidates = [
        struct(
            _posterior_probability(cause).alias("probability"),
            lit(cause).alias("suggested_cause"),
        )
        for cause in CAUSE_REGEXES
    ]
    return (
        anomalies.where(col("anomaly_type") == UNDIAGNOSED)
        .join(pattern_counts, "pattern", "left")
        .join(feature_counts, list(FEATURE_COLUMNS), "left")
        .withColumn("best", greatest(*candidates))
        .select(
            "geo",
            "country_name",
            "year",
            *RATES,
            *FEATURE_COLUMNS,
            "best.suggested_cause",
            "best.probability",
            coalesce("of_situation.n_cases", lit(0)).alias("n_similar"),
        )
    )


def _build_anomaly_features(
    gold: DataFrame, export_shares: DataFrame, policy: Policy
) -> DataFrame:
    """Return the country rows that trigger an anomaly rule, with their feature columns."""
    shares = export_shares.select("geo", "year", "gen_share")
    screened = screen_anomalies(
        filter_countries(gold).join(shares, ["geo", "year"], "left"), policy
    )

    recycling_change, recovery_change = (
        col(rate) - col(f"prev_{rate}") for rate in RATES
    )
    movement = (
        when(col("over_ceiling"), "above_ceiling")
        .when(least(recycling_change, recovery_change) < -policy.swing_limit, "drop")
        .when(col("large_swing"), "rise")
    )
    prev_movement = lag(movement).over(area_history_window())
    pattern = (
        when(
            (movement == "drop") & prev_movement.isin("above_ceiling", "rise"),
            "back_from_peak",
        )
        .when((movement == "rise") & (prev_movement == "drop"), "back_from_drop")
        .otherwise(movement)
    )
    intake_change = safe_divide(col("weight_tonnes"), col("prev_weight_tonnes")) - 1
    export_change = col("gen_share") - col("prev_gen_share")
    features = with_previous_values(screened, ["weight_tonnes", "gen_share"]).select(
        "geo",
        "country_name",
        "year",
        *RATES,
        "anomaly_type",
        "anomaly_note",
        pattern.alias("pattern"),
        _classify_change(intake_change, _INTAKE_CHANGE_THRESHOLD).alias("intake"),
        _classify_change(export_change, _EXPORT_CHANGE_THRESHOLD).alias("exports"),
    )
    return features.dropna(subset="pattern")


def _classify_change(change: Column, threshold: float) -> Column:
    return (
        when(change.isNull(), "unknown")
        .when(change > threshold, "up")
        .when(change < -threshold, "down")
        .otherwise("steady")
    )


def _count_causes(
    documented: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Count cases per group and cause into a struct column.

    Each note has a total weight of one, split evenly among the causes it matches.
    """
    cause_flags = {
        cause: (
            col("anomaly_note").rlike(f"(?i){regex}") & (_prior_probability(cause) > 0)
        ).cast("int")
        for cause, regex in CAUSE_REGEXES.items()
    }
    n_matches = sum(map(col, cause_flags))
    cause_counts = [F.sum(col(cause) / n_matches).alias(cause) for cause in cause_flags]
    cases = documented.withColumns(cause_flags).where(n_matches > 0)
    return cases.groupBy(*group_cols).agg(
        struct(count("*").alias("n_cases"), *cause_counts).alias(output_col)
    )


def _prior_probability(cause: str) -> Column:
    """Return the prior probability of a cause given the row's pattern, or 0 if it is impossible."""
    priors = [
        when(col("pattern") == pattern, _PRIOR_SHARES[causes.index(cause)])
        for pattern, causes in POSSIBLE_CAUSES.items()
        if cause in causes
    ]
    return coalesce(*priors, lit(0.0))


def _posterior_probability(cause: str) -> Column:
    """Update a cause's prior with the counts per pattern, then per feature combination."""
    probability = _prior_probability(cause)
    for counts in map(col, ("of_pattern", "of_situation")):
        cause_count, n_cases = (
            coalesce(counts[field], lit(0)) for field in (cause, "n_cases")
        )
        probability = (cause_count + _PRIOR_CASES * probability) / (
            n_cases + _PRIOR_CASES
        )
    return F.round(probability, 6)
