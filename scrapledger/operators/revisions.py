"""Track the publisher's data revisions across pulls.

A pull is the set of rows sharing a ``geo`` and ``pulled_at``: a full snapshot of that area's totals
at that time. A single area or pull can be very large, so ranking runs on the distinct pull keys
and the result is joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    lag,
    lead,
    lit,
    max_by,
    rank,
    row_number,
    struct,
    when,
)

from scrapledger.datasets import MEASURES, TOTALS
from scrapledger.functions.times import utc_timestamp_literal
from scrapledger.operators.frames import group_by_hashed_key, scoped_task_sizing
from scrapledger.operators.gold import (
    FLAG_COLUMNS,
    SERIES,
    with_status,
    build_yearly_panel,
)
from scrapledger.operators.joins import lookup_join
from scrapledger.operators.reconcile import row_diff
from scrapledger.operators.silver import cast_bronze_columns
from scrapledger.policy import RATES
from scrapledger.session import materialize, stored

PULL_KEY = ("geo", "pulled_at")

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
DELETED = "deleted"


def get_latest_pull_keys(pulls: DataFrame) -> DataFrame:
    """Return the latest ``pulled_at`` for each area."""
    return pulls.groupBy("geo").agg(F.max("pulled_at").alias("pulled_at"))


def filter_by_pull_keys(pulls: DataFrame, pull_keys: DataFrame) -> DataFrame:
    """Return the rows whose ``geo`` and ``pulled_at`` appear in ``pull_keys``."""
    return lookup_join(pulls, pull_keys.select(*PULL_KEY), PULL_KEY, "left_semi")


class Revision(NamedTuple):
    """Bronze totals split by whether their area was re-pulled, plus the latest pulls."""

    kept: DataFrame
    superseded: DataFrame
    pulled: DataFrame


def revise_totals(totals: DataFrame, pulls: DataFrame) -> Revision:
    """Split the Bronze totals into kept and superseded rows and return them with the latest pulls.

    An area's latest pull replaces all of that area's Bronze totals.
    """
    columns = [*TOTALS.key, *MEASURES]
    latest_keys = materialize(get_latest_pull_keys(pulls))
    joined_df = lookup_join(totals.select(*columns), latest_keys, ["geo"])
    return Revision(
        kept=joined_df.where(col("pulled_at").isNull()).select(*columns),
        superseded=joined_df.where(col("pulled_at").isNotNull()).select(*columns),
        pulled=filter_by_pull_keys(pulls, latest_keys).select(*columns),
    )


def filter_as_of(pulls: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows loaded at or before ``as_of``, based on ``loaded_at``, not ``pulled_at``."""
    return pulls.where(col("loaded_at") <= utc_timestamp_literal(as_of))


def snapshot_diff(pulls: DataFrame) -> DataFrame:
    """The distinct rows that differ between the last two pulls of each area that has two."""
    pull_pairs = materialize(
        pulls.select(*PULL_KEY)
        .distinct()
        .withColumn("age", row_number().over(_latest_pull_window()))
        .where(col("age") <= 2)
        .groupBy("geo")
        .agg(F.min("pulled_at").alias("before"), F.max("pulled_at").alias("after"))
        .where(col("before") < col("after"))
    )
    before_df, after_df = (
        filter_by_pull_keys(pulls, pull_pairs.withColumnRenamed(side, "pulled_at"))
        for side in ("before", "after")
    )
    columns = [*TOTALS.key, *MEASURES]
    with scoped_task_sizing(pulls):
        return stored(
            row_diff(before_df.select(*columns), after_df.select(*columns)),
            "differences",
        )


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key: the greatest ``obs_value`` string, then the greatest ``obs_flag``."""
    max_measures = F.max(struct("obs_value", "obs_flag")).alias("stated")
    return group_by_hashed_key(df, key).agg(max_measures).select(*key, "stated.*")


def revision_history(pulls: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: each version of each observation with its validity range.

    A version ends at the area's first pull that changes or omits the key. Window partitions hold at
    most one row per pull of an area, so they scale with the number of pulls, not with pull size.
    """
    next_pull = lead("pulled_at").over(Window.partitionBy("geo").orderBy("pulled_at"))
    pull_keys = materialize(
        pulls.select(*PULL_KEY).distinct().withColumn("next_pull", next_pull)
    )
    deduped_df = lookup_join(
        deduplicate_by_key(pulls, [*TOTALS.key, "pulled_at"]), pull_keys, PULL_KEY
    )

    # Put geo first: sorting is fastest when the leading column is the most selective.
    partition_columns = sorted(TOTALS.key, key=lambda name: name != "geo")
    history_window = Window.partitionBy(*partition_columns).orderBy("pulled_at")
    is_same_version = (
        lag("next_pull").over(history_window).eqNullSafe(col("pulled_at"))
        & lag("obs_value").over(history_window).eqNullSafe(col("obs_value"))
        & lag("obs_flag").over(history_window).eqNullSafe(col("obs_flag"))
    )
    return (
        deduped_df.withColumn("starts", ~is_same_version)
        .withColumn("version_no", count_if("starts").over(history_window).cast("int"))
        .groupBy(*TOTALS.key, "version_no", "obs_value", "obs_flag")
        .agg(
            F.min("pulled_at").alias("valid_from"),
            max_by("next_pull", "pulled_at").alias("valid_to"),
        )
    )


def classify_merge_actions(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return every key from either input with its source values and merge action.

    Both inputs must cover the same areas and have one row per key. Key comparison is null-safe.
    """
    key = struct(*TOTALS.key).alias("key")
    measures = struct("obs_value", "obs_flag")
    joined_df = target_df.select(key, measures.alias("old")).join(
        source_df.select(key, measures.alias("new"), "pulled_at"), "key", "full"
    )
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), INSERTED)
        .when(new.isNull(), DELETED)
        .when(old != new, UPDATED)
        .otherwise(UNCHANGED)
    )
    return joined_df.select("key.*", "new.*", "pulled_at", action.alias("last_action"))


def build_changed_panels(pulls: DataFrame, held: DataFrame | None) -> DataFrame:
    """Build the yearly panel of each area's latest pull, where ``pulls`` adds rows to that pull.

    ``held`` is the output of previous calls for these areas. Every measure and flag is aggregated
    with ``max``, so merging partial pulls is order-independent and idempotent. Rows without a year
    are kept under a null year so that a pull with no valid rows still supersedes older pulls.
    """
    typed_df = cast_bronze_columns(pulls, TOTALS, keep=["pulled_at"])
    panels_df = build_yearly_panel(typed_df, keys=[*PULL_KEY, "year"]).withColumn(
        "is_new", lit(True)
    )
    if held is not None:
        panels_df = panels_df.unionByName(held, allowMissingColumns=True)
    return (
        panels_df.withColumn("age", rank().over(_latest_pull_window()))
        .where(col("age") == 1)
        .withColumn("has_changed", bool_or("is_new").over(Window.partitionBy("geo")))
        .where("has_changed")
        .groupBy(*PULL_KEY, "year")
        .agg(*[F.max(name).alias(name) for name in (*SERIES, *FLAG_COLUMNS)])
    )


def revision_impact(old_gold: DataFrame, new_gold: DataFrame) -> DataFrame:
    """Return the area-years that were added or removed, or whose rates or status changed."""
    tracked_columns = (*RATES, "status")
    old_df, new_df = (
        with_status(gold).select("geo", "year", struct(*tracked_columns).alias(side))
        for side, gold in (("old", old_gold), ("new", new_gold))
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("revised")
    )
    diff_columns = [
        col(side)[name].alias(f"{side}_{name}")
        for name in tracked_columns
        for side in ("old", "new")
    ]
    changed_df = old_df.join(new_df, ["geo", "year"], "full").where(
        ~old.eqNullSafe(new)
    )
    return changed_df.select("geo", "year", change_type.alias("change"), *diff_columns)


def drift_from_export(pulls: DataFrame, export: DataFrame) -> DataFrame:
    """Count each pull's new, unchanged and changed rows relative to the export.

    The export is deduplicated on each join key, so every pulled row is counted exactly once.
    """
    key = list(TOTALS.key)
    measures = struct(*MEASURES).alias("stated")
    export_values = export.select(*key, measures, lit(True).alias("is_same")).distinct()
    export_keys = export.select(*key, lit(True).alias("is_known")).distinct()

    def count_rows_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    key_counts = (
        pulls.groupBy(*key, measures, "pulled_at")
        .count()
        .join(export_values, [*key, "stated"], "left")
        .groupBy(*key, "pulled_at")
        .agg(
            F.sum("count").alias("count"), count_rows_if(col("is_same")).alias("n_same")
        )
    )
    pull_counts = (
        key_counts.join(export_keys, key, "left")
        .groupBy(*PULL_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_if(col("is_known").isNull()).alias("n_new"),
            F.sum("n_same").alias("n_same"),
        )
    )
    return pull_counts.withColumn(
        "n_changed", col("n_rows") - col("n_new") - col("n_same")
    )


def _latest_pull_window() -> WindowSpec:
    """Return a window over each area's pulls, latest first.

    Filtering on the rank lets Spark drop older pulls before the shuffle.
    """
    return Window.partitionBy("geo").orderBy(desc("pulled_at"))
