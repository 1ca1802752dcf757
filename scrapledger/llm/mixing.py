"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Iterative proportional fitting (Deming and Stephan, 1940) scales the token weight of each cell
(a combination of dimension values) until every margin meets its target. A cell's weight divided by
its token count is its documents' sampling probability. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    from_json,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from scrapledger.llm.frames import unique_column_name
from scrapledger.operators.joins import fits_broadcast, lookup_join
from scrapledger.session import stored

Shares = Mapping[str, float] | DataFrame
Targets = Mapping[str, Shares]

_SWEEPS_PER_CHECK = 6
# Without a cap, the rate grows without bound when a value's target exceeds its available tokens.
_MAX_RATE = 1e12

log = logging.getLogger(__name__)


def count_tokens_by_cell(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Sum ``n_tokens`` for each combination of dimension values, cast to strings.

    Null and negative counts are treated as zero, and cells with no tokens are dropped.
    """
    group_columns = [col(name).cast("string").alias(name) for name in dimensions]
    token_sum = F.sum(greatest("n_tokens", lit(0))).alias("n_tokens")
    return stored(
        docs.groupBy(*group_columns).agg(token_sum).where(col("n_tokens") > 0), "cells"
    )


def compute_tempered_targets(cells: DataFrame, exponent: float = 0.7) -> Targets:
    """Flatten each dimension's distribution, with shares proportional to ``n_tokens ** exponent``.

    Every value gets a target, regardless of cardinality. Nulls keep their current share.
    """
    n_tokens = col("n")
    is_not_null = col("value").isNotNull()
    targets = {}
    sums = [
        F.sum(n_tokens),
        F.sum(when(is_not_null, n_tokens)),
        F.sum(when(is_not_null, n_tokens**exponent)),
    ]
    for name in cells.drop("n_tokens").columns:
        margin = cells.groupBy(col(name).alias("value")).agg(
            F.sum("n_tokens").alias("n")
        )
        total, non_null_total, tempered_total = map(lit, margin.agg(*sums).first())
        share = (
            when(
                is_not_null, n_tokens**exponent / tempered_total * non_null_total
            ).otherwise(n_tokens)
            / total
        )
        targets[name] = stored(margin.select("value", share.alias("share")), "targets")
    return targets


def rake(
    cells: DataFrame,
    targets: Targets,
    token_share: float,
    tolerance: float = 1e-4,
    max_sweeps: int = 120,
) -> DataFrame:
    """Fit each cell's sampling ``probability`` so that the expected token counts meet the targets.

    ``targets`` gives each value's desired share of the sampled tokens, per dimension. A DataFrame
    has one ``(value, share)`` row per value, including null, and unlisted values get a share of 0.
    With a mapping, nulls and unlisted values are grouped as null and get the remaining share.
    ``token_share`` is the fraction of all tokens to sample.

    Probabilities are capped at 1: a saturated cell is sampled in full, and the other cells in its
    margins cover the shortfall. If they cannot, or a listed value does not occur, that target is
    missed and a warning is logged; the last dimension is matched most closely. A cell's
    ``target_gap`` is the largest relative error between one of its margins and that margin's
    target, whether the target is infeasible or the fit has not converged.
    """
    _validate_targets(targets, token_share)
    budget = token_share * (cells.agg(F.sum("n_tokens")).first()[0] or 0)
    table, axes = _with_margin_targets(cells, targets, budget), range(len(targets))
    is_small = fits_broadcast(table)
    feasible_tokens = _count_tokens_on_target(table, axes[-1], F.sum("n_tokens"))
    rescaled_targets = {
        f"goal{axis}": _rescale_targets(table, axis, feasible_tokens, budget)
        for axis in axes[:-1]
    }
    original_targets = {f"target{axis}": col(f"goal{axis}") for axis in axes}
    table = table.withColumns(
        {**original_targets, **rescaled_targets, "rate": lit(token_share)}
    )
    for _ in range(math.ceil(max_sweeps / _SWEEPS_PER_CHECK)):
        # Keep a small table in one partition so the window functions need no shuffle.
        table = table.repartition(1) if is_small else table
        for sweep in range(1, _SWEEPS_PER_CHECK + 1):
            table = table.withColumn("previous", _sampling_probability())
            for axis in axes:
                table = _rescale_rates(table, axis, is_small)
            if not is_small or sweep == _SWEEPS_PER_CHECK:
                table = stored(table, "rates")
        max_delta = table.agg(
            F.max(F.abs(_sampling_probability() - col("previous")))
        ).first()[0]
        if not max_delta or max_delta < tolerance:
            break
    else:
        log.warning(
            "probabilities still move by %.2g after %d sweeps", max_delta, max_sweeps
        )
    shortfall = budget - min(
        _count_tokens_on_target(table, axis, _expected_sampled_tokens())
        for axis in axes
    )
    if shortfall > 100 * tolerance * budget:
        log.warning(
            "the targets are missed by %.1f%% of the sample", 100 * shortfall / budget
        )
    dimension_columns = [
        col(f"key{axis}")[0].alias(name) for axis, name in enumerate(targets)
    ]
    table = table.withColumns(
        {"probability": _sampling_probability(), "target_gap": lit(0.0)}
    )
    table = table.repartition(1) if is_small else table
    for axis in axes:
        target_gap = greatest(
            "target_gap", F.abs(try_divide("sampled", f"target{axis}") - 1)
        )
        table = (
            _with_margin_totals(table, axis, is_small)
            .withColumn("target_gap", target_gap)
            .drop("sampled")
        )
    return stored(
        table.select(*dimension_columns, "n_tokens", "probability", "target_gap"),
        "rates",
    )


def mix(
    docs: DataFrame,
    targets: Targets,
    token_share: float,
    seed: int = 0,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Add ``probability`` and ``target_gap`` from :func:`rake`, and a ``sampled`` flag.

    ``docs`` must have ``doc_id``, ``n_tokens`` and a column for each dimension. Sampling hashes the
    id and ``seed``, so it is deterministic across reruns and task retries, and rows with the same
    id (including null) get the same random draw. Documents in a cell with no tokens get probability
    0 and a null gap. The text is never read, so its length does not matter. Documents are shuffled
    only if the rates table is too large to broadcast. Pass ``cells`` to reuse existing counts.
    """
    cells = count_tokens_by_cell(docs, list(targets)) if cells is None else cells
    cell_col = unique_column_name(docs, "cell")
    rate_col = unique_column_name(docs, "rate")
    rates = rake(cells, targets, token_share)
    rates = rates.select(array(*targets), struct("probability", "target_gap")).toDF(
        cell_col, rate_col
    )
    keyed_docs = docs.withColumn(
        cell_col, array(*(_dimension_value(*target) for target in targets.items()))
    )
    probability = coalesce(col(rate_col)["probability"], lit(0.0))
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(f"mix {seed}"), "doc_id"), 11) / 2.0**53
    )
    target_gap = col(rate_col)["target_gap"]
    new_columns = {
        "probability": probability,
        "sampled": uniform_draw < probability,
        "target_gap": target_gap,
    }
    return (
        lookup_join(keyed_docs, rates, [cell_col])
        .withColumns(new_columns)
        .drop(cell_col, rate_col)
    )


def _with_margin_targets(
    cells: DataFrame, targets: Targets, budget: float
) -> DataFrame:
    """Aggregate cells by a ``key{axis}`` per dimension and add token targets as ``goal{axis}``.

    Each key wraps its value in an array to make joins on it null-safe.
    """
    keys = [
        array(_dimension_value(*target)).alias(f"key{axis}")
        for axis, target in enumerate(targets.items())
    ]
    table = stored(
        cells.groupBy(*keys).agg(F.sum("n_tokens").alias("n_tokens")), "cells"
    )
    for axis, shares in enumerate(targets.values()):
        key_col, target_col = f"key{axis}", f"goal{axis}"
        if isinstance(shares, DataFrame):
            share_lookup = shares.select(
                array(_dimension_value("value", shares)).alias(key_col), "share"
            )
            table = lookup_join(table, share_lookup, [key_col])
            share = coalesce("share", lit(0.0))
        else:
            share = _share(col(key_col)[0], shares)
        table = table.withColumn(target_col, budget * share).drop("share")
    return stored(table, "goals")


def _with_margin_totals(table: DataFrame, axis: int, is_small: bool) -> DataFrame:
    """Add ``sampled``, the expected token total of each cell's margin in one dimension.

    Uses a window for a small table, and an aggregation and join otherwise.
    """
    key_col = f"key{axis}"
    if is_small:
        return table.withColumn(
            "sampled", _expected_sampled_tokens().over(Window.partitionBy(key_col))
        )
    margins = stored(
        table.groupBy(key_col).agg(_expected_sampled_tokens().alias("sampled")),
        "margins",
    )
    return lookup_join(table, margins, [key_col])


def _rescale_rates(table: DataFrame, axis: int, is_small: bool) -> DataFrame:
    """Scale the rates so that the margins of one dimension meet their targets."""
    rate = col("rate") * coalesce(try_divide(f"goal{axis}", "sampled"), lit(0.0))
    table = _with_margin_totals(table, axis, is_small)
    return table.withColumn("rate", least(rate, lit(_MAX_RATE))).drop("sampled")


def _rescale_targets(
    table: DataFrame, axis: int, feasible_tokens: float, budget: float
) -> Column:
    """Scale one dimension's targets uniformly until their attainable total is ``feasible_tokens``.

    If dimensions disagreed on the total, every sweep would push all rates in the same direction,
    and cells with a probability just below 1 would get stuck there.
    """
    target = col(f"goal{axis}")
    scale = feasible_tokens / budget if budget else 1.0
    margins = table.groupBy(f"key{axis}", target).agg(F.sum("n_tokens").alias("n"))
    while True:
        is_saturated = scale * target >= col("n")
        sums = F.sum(when(is_saturated, col("n"))), F.sum(when(~is_saturated, target))
        saturated_tokens, unsaturated_target = margins.agg(*sums).first()
        required_scale = (
            (feasible_tokens - (saturated_tokens or 0)) / unsaturated_target
            if unsaturated_target
            else scale
        )
        if required_scale <= scale * (1 + 1e-9):
            return scale * target
        scale = required_scale


def _count_tokens_on_target(table: DataFrame, axis: int, tokens: Column) -> float:
    """Sum ``tokens`` over the margins of one dimension, capping each margin at its target."""
    margins = table.groupBy(f"key{axis}").agg(
        least(tokens, F.max(f"goal{axis}")).alias("n")
    )
    return margins.agg(F.sum("n")).first()[0] or 0.0


def _sampling_probability() -> Column:
    return least("rate", lit(1.0))


def _expected_sampled_tokens() -> Column:
    return F.sum(_sampling_probability() * col("n_tokens"))


def _dimension_value(name: str, shares: Shares) -> Column:
    value = col(name).cast("string")
    return (
        value
        if isinstance(shares, DataFrame)
        else when(value.isin(list(shares)), value)
    )


def _share(value: Column, shares: Mapping[str, float]) -> Column:
    share_map = from_json(lit(json.dumps(dict(shares))), "map<string, double>")
    remaining_share = max(0.0, 1 - math.fsum(shares.values()))
    return coalesce(try_element_at(share_map, value), lit(remaining_share))


def _validate_targets(targets: Targets, token_share: float) -> None:
    if not targets or not 0 < token_share <= 1:
        raise ValueError("name a dimension, and a token_share above 0 and at most 1")
    for name, shares in targets.items():
        if isinstance(shares, DataFrame):
            duplicate_count = count("*") - count_distinct(array("value"))
            min_share, total_share, n_duplicates = shares.agg(
                F.min("share"), F.sum("share"), duplicate_count
            ).first()
            if n_duplicates:
                raise ValueError(f"a value of {name} has more than one share")
        else:
            min_share = min(shares.values(), default=0)
            total_share = math.fsum(shares.values())
        if (min_share or 0) < 0 or (total_share or 0) > 1 + 1e-9:
            raise ValueError(
                f"the shares of {name} must not be negative or add up to more than 1"
            )
