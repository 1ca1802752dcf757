"""Cosine similarity helpers for embeddings, and a brute-force baseline for measuring recall."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from scrapledger.llm.arrays import changes
from scrapledger.llm.frames import map_batches, map_groups
from scrapledger.session import stored

# A bounded set of query points, mapping each space to its node IDs and unit vectors.
Probes = dict[int, tuple[np.ndarray, np.ndarray]]

_MEAN_RESOLUTION = 2**20


def is_valid_vector(vector: Column) -> Column:
    """Check that all components are non-null and finite, and that at least one is non-zero."""
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & exists(vector, lambda x: x != 0)


def to_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """L2-normalize the ``vector`` column as float64. Vectors must be valid and equal in size."""
    vectors = (
        batch["vector"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(batch.num_rows, -1)
    )
    # Scale first to avoid overflow or underflow when squaring very large or small components.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def split_by_space(
    points: pa.RecordBatch, max_rows: int = 1024
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a batch by ``space`` into chunks small enough to multiply with all probe vectors."""
    points = points.sort_by("space")
    spaces = points["space"].to_numpy()
    for group_start, group_end in pairwise(
        [*np.flatnonzero(changes(spaces)), len(spaces)]
    ):
        for start in range(group_start, group_end, max_rows):
            yield int(spaces[group_start]), points[
                start : min(start + max_rows, group_end)
            ]


def collect_probes(points_df: DataFrame, limit: int, *order_by: Column | str) -> Probes:
    """Collect up to ``limit`` points to the driver, taking the first by ``order_by``."""
    probes_df = (
        points_df.orderBy(*order_by).limit(limit).select("space", "node", "vector")
    )
    return {
        space: (chunk["node"].to_numpy(), to_unit_vectors(chunk))
        for batch in probes_df.toArrow().combine_chunks().to_batches()
        for space, chunk in split_by_space(batch, limit)
    }


def compute_mean_directions(points_df: DataFrame) -> DataFrame:
    """Compute the ``mean`` of the unit vectors in each ``space``.

    Components are summed as fixed-point integers, so the result is independent of partitioning.
    """

    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[list]:
        for space, chunk in split_by_space(batch):
            total = (
                np.rint(to_unit_vectors(chunk) * _MEAN_RESOLUTION)
                .astype(np.int64)
                .sum(axis=0)
            )
            yield [[space], [chunk.num_rows], [total]]

    sums_df = map_batches(
        points_df, compute_partial_sums, "space bigint, n bigint, total array<bigint>"
    )
    dimensions = sums_df.select("space", "n", posexplode("total")).groupBy(
        "space", "pos"
    )
    dimensions = dimensions.agg(
        (F.sum("col") / F.sum("n") / _MEAN_RESOLUTION).alias("mean")
    )
    sorted_means = sort_array(collect_list(struct("pos", "mean")))
    return dimensions.groupBy("space").agg(sorted_means["mean"].alias("mean"))


def generate_synthetic_neighbours(
    points_df: DataFrame, n_neighbours: int, threshold: float
) -> DataFrame:
    """Generate points whose cosine similarity to their ``origin`` is just above ``threshold``.

    These borderline matches are the hardest to find, so they measure recall when real matches are
    too rare. Synthetic points represent no input vectors, so they have ``n`` = 0.
    """
    angle = 0.999 * math.acos(threshold)

    def rotate_vectors(batch: pa.RecordBatch) -> Iterator[list]:
        for space, chunk in split_by_space(batch):
            space_size = chunk["space_size"][0].as_py()
            for node, vector in zip(chunk["node"].to_pylist(), to_unit_vectors(chunk)):
                orthogonal = np.random.default_rng(node % 2**64).standard_normal(
                    len(vector)
                )
                orthogonal -= (orthogonal @ vector) * vector
                orthogonal /= np.linalg.norm(orthogonal) or 1
                rotated = math.cos(angle) * vector + math.sin(angle) * orthogonal
                yield [[node], [space], [space_size], [rotated]]

    element_type = (
        "float" if dict(points_df.dtypes)["vector"] == "array<float>" else "double"
    )
    schema = (
        f"origin bigint, space bigint, space_size bigint, vector array<{element_type}>"
    )
    neighbours_df = map_batches(
        points_df.orderBy(F.hash("node"), "node").limit(n_neighbours),
        rotate_vectors,
        schema,
    )
    neighbours_df = neighbours_df.withColumns(
        {"node": xxhash64("origin", "space"), "n": lit(0)}
    )
    collisions_df = points_df.select("node").join(
        broadcast(neighbours_df.select("node")), "node"
    )
    return stored(
        neighbours_df.join(broadcast(collisions_df), "node", "left_anti"), "partners"
    )


def exact_link_counts(
    points_df: DataFrame, probes_df: DataFrame, threshold: float, block_size: int = 4096
) -> DataFrame:
    """Count links by brute force, returning ``(node, n_exact)`` for probes with at least one.

    ``probes_df`` is a subset of ``points_df`` of any size, and each point counts as ``n`` vectors.
    Every block of probes is compared with every block of points in the same space.
    """
    grids_df = probes_df.groupBy("space").agg(
        ceil(count("*") / block_size).alias("n_rows"),
        ceil(F.max("space_size") / block_size).alias("n_columns"),
    )
    grids_df = stored(grids_df, "grids")

    def assign_tiles(
        df: DataFrame, partition_axis: str, replication_axis: str
    ) -> DataFrame:
        return df.join(grids_df, "space").select(
            "space",
            "node",
            "n",
            "vector",
            lit(partition_axis == "row").alias("is_probe"),
            pmod(xxhash64("node"), f"n_{partition_axis}s").alias(partition_axis),
            explode(sequence(lit(0), col(f"n_{replication_axis}s") - 1)).alias(
                replication_axis
            ),
        )

    tiled_df = assign_tiles(probes_df, "row", "column").unionByName(
        assign_tiles(points_df, "column", "row")
    )
    count_links = partial(_count_probe_links, threshold)
    counts_df = map_groups(
        tiled_df, ("space", "row", "column"), count_links, "node bigint, n bigint"
    )
    return counts_df.groupBy("node").agg(F.sum("n").alias("n_exact"))


def _count_probe_links(
    threshold: float, members: pa.RecordBatch, tiles: list[tuple[int, int]]
) -> Iterator[list]:
    for start, end in tiles:
        tile = members[start:end]
        probes = tile.filter(tile["is_probe"])
        points = tile.filter(pc.invert(tile["is_probe"]))
        if probes.num_rows and points.num_rows:
            point_ids = points["node"].to_numpy()
            vectors = to_unit_vectors(points)
            for _, chunk in split_by_space(probes):
                probe_ids = chunk["node"].to_numpy()
                is_linked = to_unit_vectors(chunk) @ vectors.T >= threshold
                counts = (is_linked & (probe_ids[:, None] != point_ids)) @ points[
                    "n"
                ].to_numpy()
                yield [probe_ids[counts > 0], counts[counts > 0]]
