"""Distributed connected components, computed without collecting edges to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from scrapledger.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where root is its component's smallest id.

    ``links`` is an edge list with two id columns and is scanned more than once. Each iteration sets
    a node's parent to its smallest neighbour, shortcuts it to its grandparent, and rewires all
    other edges to the parents of their endpoints (Liu and Tarjan, 2019). Path lengths halve, so the
    iteration count is logarithmic in component size, and no step builds a node's adjacency list.
    """
    edges = _orient_edges(links, *map(col, links.columns), moved=lit(True))
    while True:
        parents = stored(
            edges.groupBy("node").agg(F.min("other").alias("root")), "parents"
        )
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("other", "above"), "other", "left"
        )
        is_parent_edge = col("other") == col("root")
        rewired_edges = _orient_edges(
            edges_with_parents,
            when(is_parent_edge, col("node")).otherwise(col("root")),
            coalesce("above", "other"),
            moved=~is_parent_edge | col("above").isNotNull(),
        )
        edges = stored(
            rewired_edges.groupBy("node", "other").agg(F.max("moved").alias("moved")),
            "links",
        )
        if edges.where("moved").isEmpty():
            return parents


def _orient_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("other")
    return df.where(src != dst).select(*endpoints, moved.alias("moved"))
