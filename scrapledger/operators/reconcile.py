"""Reconcile two loads of the same dataset at cell or row level.

Rows are matched on their natural key by exact string comparison, and a key containing a null never
matches. A key with m rows in the export and n rows in the API load produces m * n pairs.

All counts come from a single aggregation by key, which is the only shuffle of all keys. Each API
row is included twice: under its own year and, for the negative control, under the next year. The
uniqueness check, the real comparison and the control then all read the same summary row per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    grouping,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    when,
)

from scrapledger.datasets import EXPORT, MEASURES, Dataset
from scrapledger.errors import DataQualityError
from scrapledger.functions.numbers import null_safe_hash
from scrapledger.functions.text import is_year, number_of, year_of
from scrapledger.functions.times import parse_update_stamp
from scrapledger.operators.frames import scoped_task_sizing, union_tables
from scrapledger.operators.joins import (
    join_lookups,
    aggregated_within,
    balanced_full_join,
    lookup_join,
)
from scrapledger.operators.silver import (
    build_label_lookups,
    silver_columns,
    typed_observations,
)
from scrapledger.session import materialize, observe, scratch_space, stored

# Fields compared for each matched pair: each measure as text, plus the value as a number.
ASPECTS = ("value", "flag", "conf", "numeric")
DIFF_COUNTS = (
    "only_export",
    "only_api",
    "n_matched",
    *(f"{aspect}_diff" for aspect in ASPECTS),
    "total_diff",
)
KEY_COUNTS = ("export_rows", "api_rows", "export_repeats", "api_repeats")

# The export is compared with the API load as is, and with the API load shifted forward one year.
REAL, CONTROL = STAGES = ("real", "control")

# Key columns of the build_comparison_rows() output.
_KEY = ("high", "low", "time_period", "is_complete")
# Scans filter series by hash bucket, which bounds the IN list regardless of the number of series.
_SERIES_BUCKETS = 16_384
# A task holds both the partial and final aggregates of its keys, each twice the input row size.
_SUMMARY_WEIGHT = 4


def keyed_align(export: DataFrame, api: DataFrame, key: Sequence[str]) -> DataFrame:
    """Full outer join both loads, returning one row per matched pair and per unmatched row."""
    # Lead the join key with a hash so the join's sorts compare integers instead of full keys.
    key_hash = F.hash(*key).alias("key_hash")
    joined = balanced_full_join(
        export.select(key_hash, *key, struct(*MEASURES).alias("export")),
        api.select(key_hash, *key, struct(*MEASURES).alias("api")),
        ["key_hash", *key],
    )
    presence = (
        when(col("api").isNull(), "only_export")
        .when(col("export").isNull(), "only_api")
        .otherwise("both")
    )
    measure_cols = [
        col(side)[measure].alias(f"{side}_{aspect}")
        for measure, aspect in zip(MEASURES, ASPECTS, strict=False)
        for side in ("export", "api")
    ]
    return joined.select(*key, presence.alias("presence"), *measure_cols)


def build_comparison_rows(
    export: DataFrame,
    api: DataFrame,
    key: Sequence[str],
    by: Sequence[str] = (),
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """Union both loads, tagging rows by ``side``: 'export', or each of the API load's ``stages``.

    Each key is reduced to its period and a 128-bit hash of the other columns, so rows are small and
    have the same schema for all datasets. Measures stay as text, which compresses far better than
    hashes.
    """
    series_cols = [name for name in key if name != "time_period"]
    period = col("time_period")
    sides = {EXPORT: export, REAL: api}
    combined = union_tables(
        {name: df.select(*key, *MEASURES) for name, df in sides.items()}, "side"
    )
    hashed = combined.select(
        *by,
        null_safe_hash(series_cols, 1).alias("high"),
        null_safe_hash(series_cols, 2).alias("low"),
        period,
        reduce(and_, [col(name).isNotNull() for name in key]).alias("is_complete"),
        *MEASURES,
        when(col("side") == REAL, lit(list(stages)))
        .otherwise(lit([EXPORT]))
        .alias("side"),
    )
    comparison_rows = shift_periods(
        hashed.withColumn("side", explode("side")), col("side") == CONTROL
    )
    # A placeholder row that belongs to neither side ensures two empty loads still get zero counts.
    placeholder = export.sparkSession.sql("SELECT 'neither' AS side")
    return (
        comparison_rows
        if by
        else comparison_rows.unionByName(placeholder, allowMissingColumns=True)
    )


def shift_periods(df: DataFrame, is_shifted: Column) -> DataFrame:
    """Add one year to rows matching ``is_shifted``, dropping those whose period is not a year."""
    period = "time_period"
    new_period = when(is_shifted, (year_of(period) + 1).cast("string")).otherwise(
        col(period)
    )
    return df.where(~is_shifted | is_year(period)).withColumn(period, new_period)


def sum_up_keys(stated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one row per key, with each side's row count and the min and max of ``ASPECTS``.

    Unless a key's rows are already co-located, partial aggregation reduces them to one row per task
    before the shuffle, regardless of how many rows or values the key has.
    """
    summaries = []
    for side in (EXPORT, *STAGES):
        is_side = col("side") == side
        min_values, max_values = (
            struct(
                *[agg_func(when(is_side, col(name))).alias(name) for name in ASPECTS]
            )
            for agg_func in (F.min, F.max)
        )
        # Almost every key has one row per side, so store the max only if it differs from the min.
        bounds = min_values.alias("least"), when(
            max_values != min_values, max_values
        ).alias("most")
        summaries.append(struct(count_if(is_side).alias("n"), *bounds).alias(side))
    return _with_comparison_fields(stated).groupBy(*by, *_KEY).agg(*summaries)


def summarize_keys_by_series(
    stated: DataFrame, by: Sequence[str] = ()
) -> AbstractContextManager[DataFrame]:
    """Apply :func:`sum_up_keys` after a shuffle by series, in a context with tasks sized for it.

    A comparison row is much smaller than a key summary, and the years of a series compress well
    when shuffled together. A series too large for one task is aggregated before the shuffle.
    """
    return aggregated_within(
        stated, ["high"], lambda df: sum_up_keys(df, by), _SUMMARY_WEIGHT
    )


def diff_counts(
    export: DataFrame, api: DataFrame, key: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count unmatched rows and differing pairs, overall or ``by`` key columns except the period.

    ``total_diff`` sums the unmatched rows and all four difference counts, so a changed number
    counts as both a text difference and a numeric difference.
    """
    return differences(
        build_comparison_rows(export, api, key, by, [REAL]), by, [REAL]
    ).drop("stage")


def differences(
    stated: DataFrame,
    by: Sequence[str] = (),
    stages: Sequence[str] = STAGES,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Compute :func:`diff_counts` for each ``stage`` without materializing the matched pairs.

    ``keys`` optionally provides the stored :func:`sum_up_keys` result for the comparison rows in
    ``stated``. That summary resolves every key unless one side has three or more rows for it with
    differing values. The loads are rescanned only if such keys exist, and only for their rows. A
    caller passing ``keys`` must do so inside the :func:`summarize_keys_by_series` context in which
    it stored them.
    """
    key, group_cols = [*by, *_KEY], [*by, "stage"]
    summary_context = (
        summarize_keys_by_series(stated, by) if keys is None else nullcontext(keys)
    )
    with summary_context as per_key, scratch_space(
        stated.sparkSession
    ) as in_outer_scope:
        key_counts = _aggregate_key_counts(per_key, key, by, stages)
        unresolved_buckets = collect_set(pmod("open_key.high", _SERIES_BUCKETS))
        partials, metrics = observe(
            key_counts, materialize, {"open": unresolved_buckets}
        )
        if metrics["open"]:
            unresolved_keys = partials.where(col("open_key").isNotNull()).select(
                "open_key.*", "stage"
            )
            # Unlike the join, a filter is pushed down to the scans, so other series are not recomputed.
            candidates = stated.where(
                pmod("high", _SERIES_BUCKETS).isin(metrics["open"])
            )
            match_counts = _count_matching_pairs(
                lookup_join(candidates, unresolved_keys, key, "inner"), key, by
            )
            partials = partials.unionByName(match_counts, allowMissingColumns=True)

        count_cols = partials.drop(*group_cols, "open_key").columns
        sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols]
        counts = in_outer_scope(materialize, partials.groupBy(*group_cols).agg(*sums))

    diffs = {f"{name}_diff": col("n_matched") - col(f"same_{name}") for name in ASPECTS}
    total = reduce(add, diffs.values(), col("only_export") + col("only_api"))
    return counts.withColumns({**diffs, "total_diff": total}).select(
        *group_cols, *DIFF_COUNTS
    )


def negative_control(stated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run the comparison against the API load shifted by one year, which must find differences.

    Unmatched boundary years alone set ``fired``; the individual counts show which measures differ.
    """
    counts = differences(stated, by, [CONTROL]).drop("stage")
    return counts.withColumn("fired", col("total_diff") > 0)


def build_uniqueness_stage(keys: DataFrame) -> DataFrame:
    """Count each side's rows and duplicates per ``dataset``; any duplicate key fails the stage."""
    row_counts = [col(side)["n"] for side in (EXPORT, REAL)]
    n_duplicates = [F.sum(n) - count_if(n > 0) for n in row_counts]
    counts = keys.groupBy("dataset", lit("keys")).agg(
        *map(F.sum, row_counts), *n_duplicates
    )
    is_unique = col("export_repeats") + col("api_repeats") == 0
    return _unpivot_measures(counts.toDF("dataset", "stage", *KEY_COUNTS), is_unique)


def build_comparison_stages(stated: DataFrame, keys: DataFrame) -> DataFrame:
    """Count differences per ``dataset``; the real stage passes with none, the control with any."""
    is_expected = (col("total_diff") == 0) == (col("stage") == REAL)
    return _unpivot_measures(differences(stated, ["dataset"], keys=keys), is_expected)


def summarize_stages(stages: DataFrame) -> DataFrame:
    """Report per dataset whether keys are unique, no cells differ and the control fired."""

    def get_count(stage: str, measure: str) -> Column:
        return F.max(
            when((col("stage") == stage) & (col("measure") == measure), col("n"))
        )

    return stages.groupBy("dataset").agg(
        (get_count("keys", "export_repeats") == 0).alias("export_unique"),
        (get_count("keys", "api_repeats") == 0).alias("api_unique"),
        get_count("real", "total_diff").alias("real_total"),
        get_count("control", "total_diff").alias("control_total"),
        bool_and("stage_passed").alias("passed"),
    )


def row_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """The distinct rows found on only one ``side``, in a single shuffle for both directions."""
    if before.dtypes != after.dtypes:
        raise DataQualityError(
            f"schemas differ: {before.dtypes} against {after.dtypes}"
        )
    is_before = col("side") == "before"
    presence = (
        union_tables({"before": before, "after": after}, "side")
        .groupBy(*before.columns)
        .agg(
            bool_or(is_before).alias("_in_before"),
            bool_or(~is_before).alias("_in_after"),
        )
    )
    side = when(col("_in_before"), "before").otherwise("after")
    unmatched = presence.where(col("_in_before") != col("_in_after"))
    return unmatched.select(side.alias("side"), *before.columns)


def cutover_diff(
    export: DataFrame, api: DataFrame, dataset: Dataset, codes: DataFrame
) -> DataFrame:
    """Diff Silver from the export's inline labels against Silver from the API and code lists."""
    labels = {coded.export_label: coded.label for coded in dataset.coded}
    before = typed_observations(export, dataset, keep=labels).withColumnsRenamed(labels)
    after = join_lookups(
        typed_observations(api, dataset), build_label_lookups(codes, dataset)
    )
    before, after = (
        df.withColumnRenamed("obs_value", dataset.value_column)
        for df in (before, after)
    )
    columns = [name for name in silver_columns(dataset) if name in after.columns]
    with scoped_task_sizing(export, api):
        return stored(
            row_diff(before.select(*columns), after.select(*columns)), "differences"
        )


def vintage_check(export: DataFrame, api: DataFrame) -> DataFrame:
    """Match the dataset versions in both loads and add the publisher's update timestamps."""
    same_version = col("structure_id") == col("dataflow")
    export_versions = export.select("structure_id").distinct()
    api_versions = api.select("dataflow", "last_update").distinct()
    return export_versions.join(api_versions, same_version, "full").select(
        "*",
        parse_update_stamp(col("last_update")).alias("updated_at"),
        coalesce(same_version, lit(False)).alias("same_dataflow"),
    )


def _with_comparison_fields(stated: DataFrame) -> DataFrame:
    """Add the ``ASPECTS`` as numeric columns, which unlike strings avoid sort-based aggregation.

    Each measure's text becomes a 64-bit hash, which is enough since it is only compared within one
    key. The numeric value is kept as is. NaN, which Spark treats as equal to itself, represents a
    missing number.
    """
    hashes = {
        aspect: null_safe_hash([name])
        for aspect, name in zip(ASPECTS, MEASURES, strict=False)
    }
    numeric_value = coalesce(number_of("obs_value"), lit(float("nan")))
    return stated.withColumns({**hashes, "numeric": numeric_value})


def _unpivot_measures(counts: DataFrame, passed: Column) -> DataFrame:
    with_status = counts.withColumn("stage_passed", passed)
    measures = with_status.unpivot(
        ["dataset", "stage", "stage_passed"], None, "measure", "n"
    )
    return measures.select("dataset", "stage", "measure", "n", "stage_passed")


def _aggregate_key_counts(
    keys: DataFrame, key: Sequence[str], by: Sequence[str], stages: Sequence[str]
) -> DataFrame:
    """Aggregate key summaries per stage, keeping an ``open_key`` row for each unresolved key.

    If a side has one distinct value or two rows, half of its rows have the min and half the max.
    Each of the four min/max combinations then accounts for a quarter of the pairs.
    """
    stage_structs = [
        struct(lit(stage).alias("stage"), col(stage).alias("api")) for stage in stages
    ]
    export, api = sides = col(EXPORT), col("api")
    n_pairs = when(col("is_complete"), export["n"] * api["n"]).otherwise(0)
    is_unresolved = (n_pairs > 0) & reduce(
        or_, [(s["n"] > 2) & s["most"].isNotNull() for s in sides]
    )

    def count_equal_pairs(aspect: str) -> Column:
        export_bounds, api_bounds = (
            (
                side["least"][aspect],
                coalesce(side["most"][aspect], side["least"][aspect]),
            )
            for side in sides
        )
        n_equal_bounds = reduce(
            add, [(x == y).cast("int") for x in export_bounds for y in api_bounds]
        )
        return F.sum(
            when(~is_unresolved, shiftright(n_equal_bounds * n_pairs, 2))
        ).alias(f"same_{aspect}")

    return (
        keys.select(*key, export, inline(array(stage_structs)))
        .groupBy(*by, "stage", when(is_unresolved, struct(*key)).alias("open_key"))
        .agg(
            F.sum(when(n_pairs == 0, export["n"])).alias("only_export"),
            F.sum(when(n_pairs == 0, api["n"])).alias("only_api"),
            F.sum(n_pairs).alias("n_matched"),
            *map(count_equal_pairs, ASPECTS),
        )
    )


def _count_matching_pairs(
    df: DataFrame, key: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count equal pairs per compared field by multiplying both sides' row counts for each value."""
    df, side, key = _with_comparison_fields(df), col("side"), [*key, "stage"]
    flagged = df.withColumns(
        {"in_export": side == EXPORT, "in_api": side == col("stage")}
    )
    n_pairs = count_if("in_export") * count_if("in_api")
    match_counts = {
        f"same_{name}": when(grouping(name) == 0, n_pairs) for name in ASPECTS
    }
    return (
        flagged.groupingSets([[*key, name] for name in ASPECTS], *key, *ASPECTS)
        .agg(*[count.alias(name) for name, count in match_counts.items()])
        .select(*by, "stage", *match_counts)
    )
