"""Count similarity links in very large near-duplicate groups without materializing the pairs.

A *dense group* (the ``crowd`` column) contains every vector within the threshold angle of a centre.
Vectors are bucketed into concentric rings, each half the threshold angle wide: the first two form
the group and the next two its boundary. By the triangle inequality, the innermost ring is a clique
and rings more than two apart have no links. The remaining ring pairs are compared block by block,
and tasks emit only one count per vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    desc,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from scrapledger.llm.arrays import to_numpy_columns
from scrapledger.llm.blocks import explode_to_tiles
from scrapledger.llm.frames import map_batches, map_groups
from scrapledger.llm.vectors import split_by_space, collect_probes, to_unit_vectors
from scrapledger.session import stored

# Maps each vector space to the unit vectors at the centres of its dense groups.
Centres = dict[int, np.ndarray]

_DENSE_GROUP_KEY = ("space", "crowd")
_TILE_KEY = (*_DENSE_GROUP_KEY, "low", "high")
_N_INNER_RINGS = 2
# For each ring, the half-open range [start, end) of rings it is compared with.
_PARTNER_RINGS = [[1, 3], [0, 4], [0, 2], [1, 2]]
# Angular tolerance so that rounding error cannot invalidate the triangle inequality bounds.
_EPSILON = 1e-6
# Minimum number of sampled vectors needed to estimate a group's size.
_MIN_SAMPLE_COUNT = 8


def find_centres(
    samples: DataFrame,
    key_cols: Sequence[str],
    threshold: float,
    min_size: int,
    max_centres: int,
) -> Centres:
    """Return the centres of the largest groups with an estimated size of at least ``min_size``.

    ``samples`` holds one block of points per key, sampled from ``n_blocks`` similar blocks. Blocks
    are searched on the executors, and at most ``max_centres`` candidates are collected.
    """
    propose = partial(_propose_centres, threshold, min_size)
    schema = "space bigint, node bigint, size bigint, vector array<double>"
    candidates = map_groups(samples, key_cols, propose, schema)
    centres = {}
    for space, (_, vectors) in collect_probes(
        candidates, max_centres, desc("size"), "node"
    ).items():
        is_duplicate = np.triu(vectors @ vectors.T >= threshold, 1).any(axis=0)
        centres[space] = vectors[~is_duplicate]
    return centres


def split_dense_groups(
    points: DataFrame, centres: Centres, threshold: float, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points outside all dense groups, and the links with an endpoint inside one.

    Each link row records that ``node`` links to points representing ``n`` vectors and is in the
    same component as ``neighbour``. :func:`find_centres` caps the number of centres, so they are
    safe to broadcast.
    """
    centres_bc = points.sparkSession.sparkContext.broadcast(centres)
    schema = "node bigint, crowd int, ring int"
    ring_points = map_batches(
        points, lambda batch: _assign_rings(batch, centres_bc.value, threshold), schema
    )
    ring_points = stored(ring_points.join(points, "node"), "rings")

    ring = col("ring")
    n_blocks = [
        ceil(count_if(ring == i) / block_size) for i in range(len(_PARTNER_RINGS))
    ]
    group_stats = ring_points.groupBy(*_DENSE_GROUP_KEY).agg(
        F.min(when(ring == 0, col("node"))).alias("neighbour"),
        F.sum(when(ring == 0, col("n"))).alias("n_central"),
        array(*accumulate(n_blocks, initial=lit(0))).alias("first_blocks"),
    )
    members = ring_points.join(stored(group_stats, "crowds"), list(_DENSE_GROUP_KEY))
    clique_links = members.where(ring == 0).select(
        "node", "neighbour", col("n_central") - col("n")
    )
    schema = "node bigint, neighbour bigint, n bigint"
    tile_links = map_groups(
        _assign_tiles(members), _TILE_KEY, partial(_count_links, threshold), schema
    )
    ungrouped_points = points.join(
        ring_points.where(ring < _N_INNER_RINGS), "node", "left_anti"
    )
    return stored(ungrouped_points, "points"), stored(
        tile_links.union(clique_links), "links"
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each ring into blocks and pair them with the blocks of its partner rings."""
    ring = col("ring")
    block_offsets = col("first_blocks")
    n_blocks = block_offsets[ring + 1] - block_offsets[ring]
    block = block_offsets[ring] + pmod(xxhash64("node"), n_blocks)
    start, end = (block_offsets[lit(_PARTNER_RINGS)[ring][bound]] for bound in (0, 1))
    blocked_members = members.where(start < end).withColumn("block", block)
    side = when(col("low") == col("high"), col("node")).otherwise(col("block"))
    tiles = explode_to_tiles(blocked_members, sequence(start, end - 1))
    return tiles.select(*_TILE_KEY, "node", "n", side.alias("side"), "vector")


def _propose_centres(
    threshold: float,
    min_size: int,
    samples: pa.RecordBatch,
    blocks: list[tuple[int, int]],
) -> Iterator[list]:
    spaces, nodes, n_blocks = to_numpy_columns(samples, "space", "node", "n_blocks")
    for start, end in blocks:
        vectors = to_unit_vectors(samples[start:end])
        adjacency = vectors @ vectors.T >= threshold
        while (sizes := adjacency.sum(axis=1)).max() >= max(
            min_size / n_blocks[start], _MIN_SAMPLE_COUNT
        ):
            group_mask = adjacency[sizes.argmax()].copy()
            node = nodes[start:end][group_mask].min()
            estimated_size = sizes.max() * n_blocks[start]
            yield [
                [spaces[start]],
                [node],
                [estimated_size],
                [vectors[group_mask].mean(axis=0)],
            ]
            adjacency[group_mask], adjacency[:, group_mask] = False, False


def _assign_rings(
    points: pa.RecordBatch, centres: Centres, threshold: float
) -> Iterator[list]:
    """Assign each point to the first dense group containing it.

    A point joins the boundary rings of earlier groups only, so a link between two groups is
    counted once.
    """
    radii = math.acos(threshold) / 2 * np.arange(1, 5) + _EPSILON * np.array(
        [-1, 1, 1, 2]
    )
    ring_cutoffs = -np.cos(np.clip(radii, 0, math.pi))
    for space, rows in split_by_space(points):
        if space in centres:
            rings = np.searchsorted(
                ring_cutoffs, -to_unit_vectors(rows) @ centres[space].T
            )
            in_group = rings < _N_INNER_RINGS
            row_idx, group_idx = np.nonzero(
                (rings < len(radii)) & (np.cumsum(in_group, axis=1) == in_group)
            )
            yield [
                rows["node"].to_numpy()[row_idx],
                group_idx,
                rings[row_idx, group_idx],
            ]


def _count_links(
    threshold: float, members: pa.RecordBatch, tiles: list[tuple[int, int]]
) -> Iterator[list]:
    for start, end in tiles:
        nodes, weights, sides = to_numpy_columns(
            members[start:end], "node", "n", "side"
        )
        vectors = to_unit_vectors(members[start:end])
        adjacency = (vectors @ vectors.T >= threshold) & (sides[:, None] != sides)
        roots = _find_component_roots(adjacency, np.argsort(nodes))
        yield [
            column[roots >= 0] for column in (nodes, nodes[roots], adjacency @ weights)
        ]


def _find_component_roots(adjacency: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each node's component root (its first reachable node in ``order``), or -1 if isolated."""
    roots = np.full(len(adjacency), -1)
    for root in order[adjacency.any(axis=1)[order]]:
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
