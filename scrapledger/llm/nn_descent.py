"""Near-duplicate embedding detection with a k-NN graph built by NN-descent (Dong et al., 2011).

NN-descent assumes that a neighbour of a neighbour is likely a neighbour. Neighbour lists are
initialised from the leaves of a few random projection trees. Each iteration runs a local join that
compares every vector's neighbours and reverse neighbours, and each list keeps its top edges. A list
filled with *links* (edges at or above the similarity threshold) grows to hold every link found.

Iteration continues until the lists converge. Recall is then measured against brute-force search on
a sample of probe vectors and, if few probes have a link, also on synthetic neighbours generated at
the threshold. If recall is too low, the search is retried with more trees and longer lists.

Lists of unrelated vectors keep swapping one distant neighbour for another, for more iterations the
larger the table is. So once a few iterations have added almost no links, extra trees are added
regardless of measured recall, and the search follows only high-similarity edges until they converge.

A group of near-duplicates large enough to overflow a leaf would need lists as long as the group.
Its links are counted up front by :mod:`dense_groups`, and it is excluded from the graph.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from scrapledger.llm.arrays import to_numpy_columns
from scrapledger.llm.blocks import (
    explode_to_tiles,
    find_oversized_groups,
    with_block_counts,
)
from scrapledger.llm.components import connected_components
from scrapledger.llm.dense_groups import Centres, find_centres, split_dense_groups
from scrapledger.llm.frames import map_batches, map_groups
from scrapledger.llm.vectors import (
    split_by_space,
    exact_link_counts,
    is_valid_vector,
    compute_mean_directions,
    generate_synthetic_neighbours,
    to_unit_vectors,
)
from scrapledger.operators.joins import lookup_join
from scrapledger.session import observe, stored

_LEAF = ("space", "tree", "cell")
_TILE = (*_LEAF, "low", "high")
_EDGES = "node bigint, neighbour bigint, cosine double"
# Sentinel below any cosine, used as the minimum similarity for a list that is not yet full.
_NO_FLOOR = -2.0
# At this depth, the probability that all eight trees separate a pair at cosine 0.93 is under 0.1%.
_BASE_DEPTH = 4
# Number of extra hyperplanes reserved for splitting oversized leaves.
_SPARE_PLANES = 6

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NNDescentConfig:
    """Similarity threshold and search parameters for NN-descent.

    Neighbour lists are initialised from ``seed_trees`` trees. They have converged when an iteration
    adds no link and changes at most ``settled_share`` of their entries. If the recall check fails,
    the search is retried with ``n_trees`` new trees (more in a space with over 16 leaves), doubling
    on each further retry. The trees are also added if the search stalls, meaning that ``patience``
    iterations each add at most ``settled_share`` of the links.

    To measure recall, ``probe_share`` of the vectors, or about ``n_probes`` if that is more, are
    sampled by hash and compared with all others. If fewer than ``min_linked_probes`` of them have a
    link for the graph to find, that many synthetic neighbours are added. If recall is still below
    ``target_recall`` after ``max_attempts`` attempts, the result is returned with a warning; below
    ``min_recall``, an error is raised.

    Dense groups, with about ``crowd_size`` or more vectors in one leaf, have their links counted
    instead of enumerated. Each pass removes up to ``max_centres`` groups until none remain.
    """

    threshold: float = 0.93
    n_neighbours: int = 6
    seed_trees: int = 3
    n_trees: int = 8
    settled_share: float = 0.02
    leaf_size: int = 128
    block_size: int = 512
    crowd_size: int = 256
    max_centres: int = 2048
    n_probes: int = 2048
    target_recall: float = 0.99
    min_recall: float = 0.9
    max_attempts: int = 4
    seed: int = 0
    probe_share: float = 0.01
    min_linked_probes: int = 300
    patience: int = 3

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be a cosine above 0 and at most 1")
        if not 0 < self.probe_share <= 1 or self.min_linked_probes < 1:
            raise ValueError(
                "probe_share must be in (0, 1], and min_linked_probes at least 1"
            )

    @property
    def near(self) -> float:
        """The minimum cosine similarity between two vectors linked to a common third vector."""
        return 2 * self.threshold**2 - 1

    def trees_at(self, depth: int) -> int:
        """Return the tree count at ``depth`` that matches base-depth recall at the threshold."""
        collision_prob = 1 - math.acos(self.threshold) / math.pi
        if depth <= _BASE_DEPTH or collision_prob == 1:
            return self.n_trees
        base_log_miss, log_miss = (
            math.log1p(-(collision_prob**n)) for n in (_BASE_DEPTH, depth)
        )
        return math.ceil(self.n_trees * base_log_miss / log_miss)


def find_embedding_duplicates(
    embeddings: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and search metadata for each row.

    Two ``embedding`` vectors are linked if they have the same ``label`` and dimension, and their
    double-precision cosine similarity meets the threshold. There are no false positives.
    ``component_id`` is the smallest id in the connected component, and that vector is kept.
    Identical vectors are deduplicated before the search. ``route`` is 'graph', or 'crowd' for a
    vector in a dense group whose links were counted; ``audited_recall`` covers both. Ties between
    neighbours are broken by the smaller id.

    A row has no links if its id, label or vector is null, or if the vector is empty, zero or has a
    null or non-finite element. Its route is null, as is its component if the id is null. Rows with
    a duplicate id all get the result of the valid row with the greatest label and vector.
    """
    input_df = embeddings.select(col("vec_id").cast("bigint"), "label", "embedding")
    valid_df = input_df.dropna().where(is_valid_vector(col("embedding")))
    vectors = valid_df.groupBy("vec_id").agg(
        F.max(struct("label", "embedding")).alias("value")
    )
    vectors = stored(vectors, "vectors")
    distinct_df = vectors.groupBy("value").agg(
        F.min("vec_id").alias("node"), count("*").alias("n")
    )
    distinct_df = stored(distinct_df, "distinct")
    links, graph_points, recall = _find_links(_assign_space_ids(distinct_df), descent)
    nodes = (
        distinct_df.join(
            links.groupBy("node").agg(F.sum("n").alias("n_linked")), "node", "left"
        )
        .join(connected_components(links.drop("n")), "node", "left")
        .join(graph_points.select("node", lit("graph").alias("route")), "node", "left")
        .select(
            "value",
            coalesce("route", lit("crowd")).alias("route"),
            (col("n") - 1 + coalesce("n_linked", lit(0))).alias("n_links"),
            coalesce("root", "node").alias("root"),
        )
    )
    component_id = coalesce("root", "vec_id")
    return input_df.join(
        vectors.join(stored(nodes, "nodes"), "value"), "vec_id", "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        lit(recall).alias("audited_recall"),
        "route",
    )


def neighbour_graph(
    points: DataFrame, descent: NNDescentConfig, probes: DataFrame
) -> tuple[DataFrame, float]:
    """Build the neighbour graph and return its links and measured recall.

    Links have ``node``, ``neighbour`` and ``n``, the number of vectors the neighbour represents.
    ``points`` has ``node``, ``n``, ``vector``, the ``space`` within which vectors are compared, and
    its ``space_size``. Each row of ``probes`` has ``n_exact`` true links, ``n_counted`` of which
    are outside the graph. Recall is the mean per-probe recall, or the recall on synthetic links if
    that is lower.
    """
    weights = points.select("node", "n").toDF("neighbour", "n")
    synthetic_links = None
    if probes.where("n_exact > n_counted").count() < descent.min_linked_probes:
        synthetic_points = generate_synthetic_neighbours(
            points, descent.min_linked_probes, descent.threshold
        )
        synthetic_links = synthetic_points.select(
            "node", col("origin").alias("neighbour")
        )
        points = points.unionByName(synthetic_points.drop("origin"))

    points_with_mean = lookup_join(
        points, stored(compute_mean_directions(points), "means"), ["space"]
    )
    graph = None
    floor = _NO_FLOOR
    for attempt in range(descent.max_attempts):
        seed_edges = _find_leaf_edges(points_with_mean, descent, attempt, floor)
        graph, has_converged = _run_nn_descent(
            points, graph, seed_edges, descent, floor
        )
        links = graph.where(_is_link(descent)).join(weights, "neighbour")
        links = links.select("node", "neighbour", "n")
        recall = _recall(links, probes, synthetic_links)
        needs_more_trees = not (has_converged or attempt)
        if recall >= descent.target_recall and not needs_more_trees:
            break
        floor = descent.near if needs_more_trees else _NO_FLOOR
        descent = replace(
            descent, n_neighbours=descent.n_neighbours * (2 if attempt else 1)
        )
    if recall < descent.target_recall:
        if recall < descent.min_recall:
            raise RuntimeError(
                f"the graph holds only {recall:.1%} of the probes' links"
            )
        log.warning("the graph holds only %.1f%% of the probes' links", 100 * recall)
    return (
        links
        if synthetic_links is None
        else links.join(synthetic_links, "node", "left_anti")
    ), recall


def _run_nn_descent(
    points: DataFrame,
    graph: DataFrame | None,
    seed_edges: DataFrame,
    descent: NNDescentConfig,
    floor: float,
) -> tuple[DataFrame, bool]:
    """Refine the graph along new edges at or above ``floor``; return it and True if never stalled."""
    graph, counts = _merge(graph, seed_edges, descent)
    n_idle_iterations, has_stalled = 0, False
    while counts["new_links"] or counts["new"] > descent.settled_share * counts["all"]:
        if n_idle_iterations >= descent.patience:
            floor, has_stalled = descent.near, True
        if floor > _NO_FLOOR and not counts["new_links"]:
            if counts["new_near"] <= descent.settled_share * counts["all"]:
                break
        flagged_graph = graph.withColumn(
            "is_new", col("is_new") & (col("cosine") >= floor)
        )
        graph, counts = _merge(
            graph, _introductions(points, flagged_graph, descent), descent
        )
        n_idle_iterations += (
            counts["new_links"] <= descent.settled_share * counts["links"]
        )
    return graph, not has_stalled


def _recall(links: DataFrame, probes: DataFrame, planted: DataFrame | None) -> float:
    link_counts = links.groupBy("node").agg(F.sum("n").alias("n_listed"))
    probe_recall = (col("n_counted") + coalesce("n_listed", lit(0))) / col("n_exact")
    recalls = probes.join(link_counts, "node", "left").agg(
        avg(least(probe_recall, lit(1.0)))
    )
    if planted is not None:
        synthetic_matches = planted.join(links, ["node", "neighbour"], "left")
        recalls = recalls.union(
            synthetic_matches.agg(avg(col("n").isNotNull().cast("double")))
        )
    return min(
        (recall for (recall,) in recalls.collect() if recall is not None), default=1.0
    )


def _find_linked_probes(points: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Sample probes by hash and return ``(node, n_exact)`` for those with at least one link."""
    uniform_hash = shiftrightunsigned(xxhash64("node"), 11) / 2.0**53
    fraction = max(descent.probe_share, descent.n_probes / max(points.count(), 1))
    return stored(
        exact_link_counts(
            points, points.where(uniform_hash < fraction), descent.threshold
        ),
        "audit",
    )


def _find_links(
    points: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, DataFrame, float]:
    """Return all links in the :func:`neighbour_graph` schema, the graph's points, and recall."""
    probes = _find_linked_probes(points, descent)
    dense_links = points.select("node", col("node").alias("neighbour"), "n").limit(0)
    while centres := _find_dense_group_centres(points, descent):
        points, links = split_dense_groups(
            points, centres, descent.threshold, descent.block_size
        )
        dense_links = dense_links.union(links)
    dense_link_counts = dense_links.groupBy("node").agg(F.sum("n").alias("n_counted"))
    probes = probes.join(dense_link_counts, "node", "left").fillna(0)
    graph_links, recall = neighbour_graph(points, descent, stored(probes, "audit"))
    return graph_links.union(dense_links), points, recall


def _find_dense_group_centres(points: DataFrame, descent: NNDescentConfig) -> Centres:
    """Find dense group centres by sampling one block per oversized leaf, regardless of table size.

    The hyperplanes pass through the origin, since mean-centred ones would split a large group.
    """
    blocks = _assign_blocks(
        _build_projection_trees(points, descent, attempt=0), descent.crowd_size
    )
    samples = (
        blocks.where("n_blocks > 1 and block = 0").drop("space").join(points, "node")
    )
    return find_centres(
        samples, _LEAF, descent.threshold, descent.crowd_size, descent.max_centres
    )


def _is_link(descent: NNDescentConfig) -> Column:
    return col("cosine") >= descent.threshold


def _assign_space_ids(distinct_df: DataFrame) -> DataFrame:
    """Assign each (label, dimension) group a ``space`` id equal to its smallest node id."""
    points = distinct_df.select(
        "node",
        "n",
        "value.label",
        size("value.embedding").alias("width"),
        col("value.embedding").alias("vector"),
    )
    spaces = points.groupBy("label", "width").agg(
        F.min("node").alias("space"), count("*").alias("space_size")
    )
    points_with_space = points.join(stored(spaces, "spaces"), ["label", "width"])
    return stored(points_with_space.drop("label", "width"), "points")


def _build_projection_trees(
    points: DataFrame, descent: NNDescentConfig, attempt: int
) -> DataFrame:
    """Return each node's leaf in every tree, centring on its space's ``mean`` if present."""
    schema = "node bigint, space bigint, tree int, spare array<float>, cell bigint"
    return stored(
        map_batches(points, partial(_assign_leaves, descent, attempt), schema), "leaves"
    )


def _assign_blocks(leaves: DataFrame, block_size: int) -> DataFrame:
    """Hash each node into a ``block``, one of its leaf's ``n_blocks``."""
    oversized = find_oversized_groups(leaves, _LEAF, lit(1), block_size)
    block = pmod(xxhash64("node", "tree", "cell"), "n_blocks")
    return with_block_counts(leaves.drop("spare"), oversized).withColumn("block", block)


def _split_oversized_leaves(leaves: DataFrame, leaf_size: int) -> DataFrame:
    """Bisect each oversized leaf as often as needed, using spare hyperplanes through its mean.

    Leaves that remain oversized are hashed into several ``block`` values to keep the cost linear.
    """
    projections = [col("spare")[plane] for plane in range(_SPARE_PLANES)]
    means = array([avg(projection) for projection in projections]).alias("middles")
    leaf_stats = leaves.groupBy(*_LEAF).agg(count("*").alias("size"), means)
    oversized = stored(leaf_stats.where(col("size") > 2 * leaf_size), "overfull")
    if oversized.isEmpty():
        return leaves.withColumn("block", lit(0))
    split_bits = [
        when(col("size") > leaf_size * 2**plane, projection > col("middles")[plane])
        for plane, projection in enumerate(projections)
    ]
    split_leaves = lookup_join(leaves, oversized, _LEAF).withColumn(
        "cell", xxhash64("cell", *split_bits)
    )
    return _assign_blocks(
        stored(split_leaves.select("node", *_LEAF), "leaves"), 4 * leaf_size
    )


def _find_leaf_edges(
    points: DataFrame, descent: NNDescentConfig, attempt: int, floor: float = _NO_FLOOR
) -> DataFrame:
    """Return candidate edges at or above ``floor`` between vectors that share a tree leaf."""
    blocks = _split_oversized_leaves(
        _build_projection_trees(points, descent, attempt), descent.leaf_size
    )
    diagonal_tile_columns = {
        "low": col("block"),
        "high": col("block"),
        "side": col("node"),
    }
    points_with_floor = points.withColumn("floor", lit(floor))
    return _compare(
        blocks.withColumns(diagonal_tile_columns), points_with_floor, descent
    )


def _introductions(
    points: DataFrame, graph: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Run the NN-descent local join on neighbourhoods that changed in the last iteration.

    Linked vectors have nearly the same neighbours, so each one's neighbours are grouped into the
    cell of the smallest node it links to. A near-duplicate group is then compared once rather than
    once per member.
    """
    node_summaries = graph.where(col("rank") == 1).select("node", "cell", "floor")
    edges = graph.select("node", "neighbour", "is_new")
    symmetric_edges = edges.union(edges.select("neighbour", "node", "is_new")).join(
        node_summaries, "node"
    )
    members = symmetric_edges.groupBy("cell", col("neighbour").alias("node"))
    members = stored(members.agg(F.max("is_new").alias("is_new")), "members")

    cells = members.groupBy("cell").agg(
        ceil(count("*") / descent.block_size).alias("n_blocks"),
        F.max("is_new").alias("active"),
    )
    blocks = members.join(stored(cells.where("active"), "cells"), "cell")
    blocks = blocks.withColumn("block", pmod(xxhash64("node"), "n_blocks"))
    tiles = _build_all_pair_tiles(blocks).withColumn("tree", lit(0))
    points_with_floor = points.join(node_summaries.drop("cell"), "node", "left").fillna(
        {"floor": _NO_FLOOR}
    )
    return _compare(tiles, points_with_floor, descent)


def _build_all_pair_tiles(blocks: DataFrame) -> DataFrame:
    """Build a tile for every pair of blocks in a cell, so that splitting the cell loses no pair."""
    tiles = explode_to_tiles(blocks, sequence(lit(0), col("n_blocks") - 1))
    side = when(col("low") == col("high"), col("node")).otherwise(col("block"))
    return tiles.withColumn("side", side)


def _compare(
    tiles: DataFrame, points: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Score tile members with different ``side`` values and return the candidate edges."""
    members = tiles.drop("space").join(points, "node")
    members = members.select(*_TILE, "node", "side", "floor", "vector")
    return map_groups(members, _TILE, partial(_find_top_edges, descent), _EDGES)


def _merge(
    graph: DataFrame | None, offered: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, dict[str, int]]:
    """Merge candidate edges into the graph, returning the new graph and edge counts by category.

    ``is_new`` flags edges that were not already in the graph. Each edge also carries its neighbour
    list's ``cell`` and ``floor``, the minimum similarity required to enter that list.
    """
    edges = offered.withColumn("is_new", lit(True))
    if graph is not None:
        edges = edges.union(graph.select(*offered.columns, lit(False)))
    edges = edges.repartition("node").groupBy("node", "neighbour")
    edges = edges.agg(F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new"))

    node_window = Window.partitionBy("node")
    is_link = _is_link(descent)
    is_new = col("is_new")
    rank = row_number().over(node_window.orderBy(desc("cosine"), "neighbour"))
    top_edges = edges.withColumn("rank", rank).where(
        (col("rank") <= descent.n_neighbours) | is_link
    )
    is_full = F.max("rank").over(node_window) >= descent.n_neighbours
    summary_columns = {
        "cell": least("node", F.min(when(is_link, col("neighbour"))).over(node_window)),
        "floor": when(is_full, F.min("cosine").over(node_window)).otherwise(_NO_FLOOR),
    }
    metrics = {
        "all": count("*"),
        "links": count_if(is_link),
        "new": count_if(is_new),
        "new_near": count_if(is_new & (col("cosine") >= descent.near)),
        "new_links": count_if(is_new & is_link),
    }
    return observe(
        top_edges.withColumns(summary_columns),
        partial(stored, purpose="graph"),
        metrics,
    )


def _assign_leaves(
    descent: NNDescentConfig, attempt: int, points: pa.RecordBatch
) -> Iterator[list]:
    has_mean = "mean" in points.column_names
    for space, batch in split_by_space(points):
        nodes, space_sizes = to_numpy_columns(batch, "node", "space_size")
        vectors = to_unit_vectors(batch) - (batch["mean"][0].as_py() if has_mean else 0)
        depth = ((int(space_sizes[0]) - 1) // descent.leaf_size).bit_length()
        n_trees = (
            descent.trees_at(depth) * 2 ** (attempt - 1)
            if attempt
            else descent.seed_trees
        )
        shape = (vectors.shape[1], n_trees, depth + _SPARE_PLANES)
        planes = np.random.default_rng([descent.seed, attempt]).standard_normal(shape)
        projections = np.tensordot(vectors, planes, 1).reshape(-1, shape[2])
        spare_projections = pa.FixedSizeListArray.from_arrays(
            projections[:, depth:].ravel(), _SPARE_PLANES
        )
        cells = (projections[:, :depth] > 0) @ 2 ** np.arange(depth)
        row_idx, tree_idx = np.indices((len(nodes), n_trees)).reshape(2, -1)
        yield [
            nodes[row_idx],
            np.full(len(row_idx), space),
            tree_idx,
            spare_projections,
            cells,
        ]


def _find_top_edges(
    descent: NNDescentConfig, members: pa.RecordBatch, tiles: list[tuple[int, int]]
) -> Iterator[list]:
    nodes, sides, floors = to_numpy_columns(members, "node", "side", "floor")
    edge_buffer = []
    for start, end in tiles:
        vectors = to_unit_vectors(members[start:end])
        cosines = vectors @ vectors.T
        cosines[sides[start:end, None] == sides[start:end]] = -np.inf
        top_k = min(descent.n_neighbours, end - start)
        cutoffs = np.maximum(
            floors[start:end], np.partition(cosines, -top_k)[:, -top_k]
        )
        row_idx, col_idx = np.nonzero(
            cosines >= np.minimum(cutoffs, descent.threshold)[:, None]
        )
        edge_buffer.append(
            (nodes[start + row_idx], nodes[start + col_idx], cosines[row_idx, col_idx])
        )
        if end - start > descent.leaf_size or end == len(nodes):
            yield [np.concatenate(chunks) for chunks in zip(*edge_buffer)]
            edge_buffer = []
