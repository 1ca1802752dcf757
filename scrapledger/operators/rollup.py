"""Roll up tonnage through the waste category hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    get,
    lag,
    lit,
    posexplode,
    size,
    when,
)

from scrapledger.functions.numbers import round_for_comparison
from scrapledger.operators.frames import scoped_task_sizing
from scrapledger.operators.joins import hot_key_condition, lookup_join
from scrapledger.session import materialize, scratch_space, stored

_CELL = ("geo", "year", "operation_code")
_NODE = (*_CELL, "waste_code")
# Task sizing weight: each row is buffered in three sorts and one aggregation.
_COPIES_HELD = 4


def resolve_ancestors(tree: DataFrame) -> DataFrame:
    """Return each ``waste_code`` in the tree with its ``ancestors``, nearest first.

    Edges to unknown codes and edges within a cycle are ignored. Each self-join doubles the path
    length (pointer jumping), so the number of iterations is logarithmic in the tree depth.
    """
    known_codes = tree.select(
        col("code").alias("parent_code"), lit(True).alias("is_open")
    )
    path = when(col("is_open"), array("code", "parent_code")).otherwise(array("code"))
    paths = tree.join(known_codes, "parent_code", "left").select(
        path.alias("path"), "is_open"
    )
    unique_codes = array_distinct("path")
    has_cycle = size(unique_codes) < size("path")
    while True:
        paths = materialize(paths.withColumn("is_open", col("is_open") & ~has_cycle))
        open_paths = paths.where("is_open")
        if open_paths.isEmpty():
            break
        extensions = paths.select(col("path").alias("further"), "is_open")
        join_condition = element_at("path", -1) == get("further", 0)
        joined_df = open_paths.select("path").join(extensions, join_condition)
        extended_path = concat("path", F.slice("further", 2, size("further")))
        closed_paths = paths.where(~col("is_open").eqNullSafe(True))
        paths = closed_paths.union(joined_df.select(extended_path, "is_open"))

    # Truncate a cyclic path where it enters the cycle, which is the first code that repeats.
    cutoff = when(has_cycle, array_position("path", get("path", size(unique_codes))))
    ancestors = F.slice("path", 2, coalesce(cutoff.cast("int"), size("path")) - 1)
    return paths.select(
        get("path", 0).alias("waste_code"), ancestors.alias("ancestors")
    )


def category_rollup(
    detail: DataFrame, tree: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Reconcile each reported category and each of its ancestors with the sum of its children.

    An unreported child contributes the sum of its own children. A parent is ``balanced`` if it
    differs from that sum by at most ``tolerance``, a fraction of the parent's reported tonnes.

    Rows are repartitioned once by area, year and operation and aggregated within each partition.
    Only hot keys, which are too large for one task, are reshuffled by category at each step.
    """
    valid_df = detail.dropna(subset=["operation_code", "waste_code", "obs_value"])
    with scratch_space(detail.sparkSession) as run_in_outer_scope:
        paths = resolve_ancestors(tree)
        with scoped_task_sizing(detail, weight=_COPIES_HELD):
            reported_df = valid_df.groupBy(*_NODE).agg(
                F.max("obs_value").alias("reported")
            )
            reported_df = stored(reported_df, "reported")
            hierarchy_df = lookup_join(reported_df, paths, ["waste_code"])
            if (is_hot_key := hot_key_condition(reported_df, _CELL)) is None:
                nodes = _build_rollup_nodes(hierarchy_df.repartition(*_CELL))
            else:
                nodes = _build_rollup_nodes(
                    hierarchy_df.where(~is_hot_key).repartition(*_CELL)
                )
                nodes = nodes.union(_build_rollup_nodes(hierarchy_df.where(is_hot_key)))
            nodes = run_in_outer_scope(stored, nodes, "categories")

    residual = round_for_comparison(col("reported_tonnes") - col("children_tonnes"))
    is_balanced = F.abs(residual) <= round_for_comparison(
        tolerance * F.abs("reported_tonnes")
    )
    return nodes.withColumns({"residual": residual, "balanced": is_balanced})


def _build_rollup_nodes(hierarchy_df: DataFrame) -> DataFrame:
    """Aggregate child counts and tonnes for each reported code and its ancestors.

    Tonnes propagate upward only as far as the nearest reported ancestor.
    """
    height = col("height")
    node_window = Window.partitionBy(*_NODE)
    # Several paths can pass through an unreported code; only the first counts it as a child.
    exploded_df = _explode_ancestor_paths(hierarchy_df).withColumns(
        {
            "is_reported": F.min(height).over(node_window) == 0,
            "is_first_path": col("start") == F.min("start").over(node_window),
        }
    )
    path_window = Window.partitionBy(*_CELL, "start").orderBy(height)
    preceding_window = path_window.rowsBetween(Window.unboundedPreceding, -1)
    has_reported_below = (
        count_if(col("is_reported") & (height > 0)).over(preceding_window) > 0
    )
    child_increment = (
        lag(col("is_first_path") & ~col("is_reported")).over(path_window).cast("bigint")
    )
    propagated_df = exploded_df.withColumns(
        {
            "tonnes": when((height > 0) & ~has_reported_below, col("tonnes")),
            "n": when(height == 1, col("n"))
            .when(height > 1, child_increment)
            .otherwise(0),
        }
    )
    return propagated_df.groupBy(*_NODE, "parent_code").agg(
        F.max("reported").alias("reported_tonnes"),
        F.sum("n").alias("n_children"),
        round_for_comparison(F.sum("tonnes")).alias("children_tonnes"),
    )


def _explode_ancestor_paths(hierarchy_df: DataFrame) -> DataFrame:
    """Emit each reported code at ``height`` 0, plus a row per node on its parent's path to the root.

    ``start`` is the parent code, or the code itself for a root. Siblings are pre-aggregated into
    their total ``tonnes`` and count ``n``, so only one row per parent is exploded along the path.
    """
    code = col("waste_code")
    parent = get("ancestors", 0)
    height = col("height")
    hierarchy_df = hierarchy_df.withColumns(
        {"start": coalesce(parent, code), "is_top": parent.isNull()}
    )
    sibling_window = Window.partitionBy(*_CELL, "start", "is_top")
    sibling_totals_df = hierarchy_df.withColumns(
        {
            "tonnes": F.sum("reported").over(sibling_window),
            "n": count("*").over(sibling_window),
            "climbs": (code == F.min(code).over(sibling_window)) & ~col("is_top"),
        }
    )
    path = when(col("climbs"), concat(array(code), "ancestors")).otherwise(array(code))
    return sibling_totals_df.select(
        "*", posexplode(path).alias("height", "step")
    ).select(
        *_CELL,
        col("step").alias("waste_code"),
        get("ancestors", height).alias("parent_code"),
        when(height == 0, col("reported")).alias("reported"),
        "start",
        "height",
        "tonnes",
        "n",
    )
