"""Test NN-Descent embedding deduplication against a brute-force all-pairs comparison."""

from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scrapledger.llm import nn_descent, queries
from scrapledger.llm.nn_descent import NNDescentConfig, find_embedding_duplicates
from scrapledger.llm.vectors import exact_link_counts, compute_mean_directions
from scrapledger.session import stored
from tests.compare import assert_same_rows
from tests.llm.corpus import find_connected_components, with_clashing_columns

FIELDS = [
    ("vec_id", pa.int64()),
    ("embedding", pa.list_(pa.float64())),
    ("label", pa.int32()),
]
DIAGNOSTIC_COLUMNS = ("audited_recall", "route")


def make_embeddings_table(rows):
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(FIELDS)))


def make_clustered_vectors(n_random, cluster_sizes, noise):
    """Return shuffled rows of random vectors and near-duplicate clusters, with two labels."""
    rng = np.random.default_rng(1)
    clusters = [
        rng.normal(size=32) + noise * rng.normal(size=(n, 32)) for n in cluster_sizes
    ]
    vectors = rng.permutation(
        np.concatenate([rng.normal(size=(n_random, 32)), *clusters])
    )
    return [(n, vector.tolist(), int(n % 5 == 0)) for n, vector in enumerate(vectors)]


def make_pairs_with_cosine(cosine, n_pairs):
    """Return two arrays of random unit vectors with the given row-wise cosine similarity."""
    axes = np.linalg.qr(np.random.default_rng(4).normal(size=(n_pairs, 32, 3))).Q
    return axes[..., 1], cosine * axes[..., 1] + np.sqrt(1 - cosine**2) * axes[..., 2]


def make_points_table(vectors, space_size):
    common = {"space": 0, "space_size": space_size, "n": 1, "mean": np.zeros(32)}
    return pa.Table.from_pylist(
        [{"node": n, "vector": v, **common} for n, v in enumerate(vectors)]
    )


def brute_force_deduplicate(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    links = ids[np.argwhere(adjacency)].tolist()
    degrees = Counter(src for src, _ in links)
    roots = find_connected_components(ids.tolist(), links)
    return [(node, degrees[node], root, node == root) for node, root in roots.items()]


def test_embedding_dedup(spark, tmp_path):
    rows = make_clustered_vectors(1500, [2] * 40 + [3, 12, 90], noise=0.22)
    pq.write_table(make_embeddings_table(rows), tmp_path / "embeddings.parquet")
    result = queries.embedding_dedup(spark, str(tmp_path))
    assert_same_rows(
        result.drop("audited_recall"),
        [(*row, "graph") for row in brute_force_deduplicate(rows)],
    )
    assert result.first().audited_recall >= 0.99


def test_nn_descent_finds_links_missed_by_seed_trees(spark, monkeypatch):
    rows = [
        (n, vector, 1)
        for n, vector, _ in make_clustered_vectors(3000, [2] * 400, noise=0.22)
    ]
    merge_spy = Mock(wraps=nn_descent._merge)
    recall_spy = Mock(wraps=nn_descent._recall)
    monkeypatch.setattr(nn_descent, "_merge", merge_spy)
    monkeypatch.setattr(nn_descent, "_recall", recall_spy)
    result = find_embedding_duplicates(
        spark.createDataFrame(make_embeddings_table(rows)).coalesce(2)
    )

    n_exact = sum(row[1] for row in brute_force_deduplicate(rows))
    n_seeded = merge_spy.call_args_list[1].args[0].where("cosine >= 0.93").count()
    n_after_descent = recall_spy.call_args_list[0].args[0].count()
    assert n_seeded < 0.95 * n_exact < n_after_descent
    assert sum(row.n_links for row in result.collect()) >= 0.99 * n_exact


def test_mostly_random_vectors_converge_quickly_with_full_recall(spark, monkeypatch):
    rows = [
        (n, vector, 1)
        for n, vector, _ in make_clustered_vectors(6000, [2] * 100, noise=0.1)
    ]
    candidates_spy = Mock(wraps=nn_descent._introductions)
    monkeypatch.setattr(nn_descent, "_introductions", candidates_spy)
    result = find_embedding_duplicates(
        spark.createDataFrame(make_embeddings_table(rows)).coalesce(2)
    )
    assert_same_rows(result.drop(*DIAGNOSTIC_COLUMNS), brute_force_deduplicate(rows))
    assert candidates_spy.call_count <= 6


def test_uncentred_vectors_with_sparse_links_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    n, config = 40_000, NNDescentConfig()
    points = make_points_table(
        np.random.default_rng(6).normal(1.5, size=(n, 64)), n
    ).drop("mean")
    points = stored(spark.createDataFrame(points), "points")
    compare_mock = Mock()
    link_counts_mock = Mock(return_value=points.limit(0))
    monkeypatch.setattr(nn_descent, "_compare", compare_mock)
    monkeypatch.setattr(nn_descent, "exact_link_counts", link_counts_mock)
    nn_descent._find_leaf_edges(
        points.join(compute_mean_directions(points), "space"), config, attempt=0
    )
    nn_descent._find_linked_probes(points, config)
    tile_sizes = (
        compare_mock.call_args.args[0].groupBy("tree", "cell", "low").count().collect()
    )
    assert sum(size**2 for *_, size in tile_sizes) < 0.02 * n**2
    assert (
        link_counts_mock.call_count == 1
        and link_counts_mock.call_args.args[1].count() < 0.06 * n
    )


def test_finds_all_links_in_cluster_exceeding_neighbour_leaf_and_block_limits(spark):
    rows = make_clustered_vectors(100, [160], noise=0.05)
    config = NNDescentConfig(
        n_neighbours=3, seed_trees=3, leaf_size=4, block_size=32, n_probes=1
    )
    result = find_embedding_duplicates(
        spark.createDataFrame(make_embeddings_table(rows)), config
    )
    assert_same_rows(result.drop(*DIAGNOSTIC_COLUMNS), brute_force_deduplicate(rows))


def test_dense_cluster_links_are_counted_outside_neighbour_graph(spark, monkeypatch):
    rng = np.random.default_rng(2)
    axes = np.eye(32)
    centres = [axes[0], np.cos(0.42) * axes[0] + np.sin(0.42) * axes[1]]
    clusters = [centre + 0.015 * rng.normal(size=(300, 32)) for centre in centres]
    border_points = axes[0] + 0.06 * rng.normal(size=(60, 32))
    vectors = np.concatenate(
        [*clusters, clusters[0][:9], border_points, border_points[:3], axes[2:]]
    )
    rows = [
        (n, vector.tolist(), 1) for n, vector in enumerate(rng.permutation(vectors))
    ]

    graph_spy = Mock(wraps=nn_descent.neighbour_graph)
    monkeypatch.setattr(nn_descent, "neighbour_graph", graph_spy)
    result = find_embedding_duplicates(
        spark.createDataFrame(make_embeddings_table(rows)),
        NNDescentConfig(block_size=64),
    )
    assert_same_rows(result.drop(*DIAGNOSTIC_COLUMNS), brute_force_deduplicate(rows))
    assert graph_spy.call_args.args[0].count() < 150
    assert result.where("route = 'crowd'").count() > 600
    assert graph_spy.call_args.args[2].count() > 600


def test_large_cluster_near_threshold_materializes_few_edges(spark, monkeypatch):
    rows = make_clustered_vectors(50, [1200], noise=0.22)
    components_spy = Mock(wraps=nn_descent.connected_components)
    monkeypatch.setattr(nn_descent, "connected_components", components_spy)
    result = find_embedding_duplicates(
        spark.createDataFrame(make_embeddings_table(rows)),
        NNDescentConfig(crowd_size=32),
    )
    expected = brute_force_deduplicate(rows)
    assert_same_rows(result.drop(*DIAGNOSTIC_COLUMNS), expected)
    assert (
        components_spy.call_args.args[0].count() < sum(row[1] for row in expected) / 50
    )


def test_detects_dense_clusters_over_multiple_passes_without_probes(spark, monkeypatch):
    rows = [
        (n, vector, 1)
        for n, vector, _ in make_clustered_vectors(40, [100, 100, 100], noise=0.05)
    ]
    graph_spy = Mock(wraps=nn_descent.neighbour_graph)
    monkeypatch.setattr(nn_descent, "neighbour_graph", graph_spy)
    config = NNDescentConfig(crowd_size=32, max_centres=1, n_probes=1)
    result = find_embedding_duplicates(
        spark.createDataFrame(make_embeddings_table(rows)), config
    )
    assert_same_rows(result.drop(*DIAGNOSTIC_COLUMNS), brute_force_deduplicate(rows))
    assert graph_spy.call_args.args[0].count() == 40


def test_finds_all_links_between_dense_clusters_along_an_arc(spark):
    angles = np.random.default_rng(3).uniform(0, 2.5, 500)
    rows = [(n, [np.cos(angle), np.sin(angle)], 1) for n, angle in enumerate(angles)]
    config = NNDescentConfig(crowd_size=32, block_size=16)
    result = find_embedding_duplicates(
        spark.createDataFrame(make_embeddings_table(rows)), config
    )
    assert_same_rows(result.drop(*DIAGNOSTIC_COLUMNS), brute_force_deduplicate(rows))


def test_audit_raises_on_low_recall(spark):
    embeddings = spark.createDataFrame(
        make_embeddings_table(make_clustered_vectors(0, [2] * 300, noise=0.22))
    )
    low_recall_config = NNDescentConfig(
        n_neighbours=1, seed_trees=1, leaf_size=1, max_attempts=1
    )
    with pytest.raises(RuntimeError, match="of the probes' links"):
        find_embedding_duplicates(embeddings, low_recall_config)


def test_audit_injects_synthetic_neighbours_when_links_are_sparse(spark):
    singletons = np.random.default_rng(5).normal(size=(2000, 32))
    vectors = np.concatenate([singletons, *make_pairs_with_cosine(0.931, 30)])
    rows = [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)]
    low_recall_config = NNDescentConfig(
        n_neighbours=1, seed_trees=1, leaf_size=1, n_probes=8, max_attempts=1
    )
    with pytest.raises(RuntimeError, match="of the probes' links"):
        find_embedding_duplicates(
            spark.createDataFrame(make_embeddings_table(rows)), low_recall_config
        )


def test_audit_sample_scales_with_table_size(spark):
    points = spark.createDataFrame(
        make_points_table(np.concatenate(make_pairs_with_cosine(0.95, 5000)), 10_000)
    )
    ground_truth = nn_descent._find_linked_probes(
        points, NNDescentConfig(n_probes=1, min_linked_probes=1)
    ).collect()
    assert 70 < len(ground_truth) < 130 and {row.n_exact for row in ground_truth} == {1}


def test_audit_counts_each_link_once_across_blocks(spark):
    points = spark.createDataFrame(
        make_points_table(np.concatenate(make_pairs_with_cosine(0.95, 20)), 40)
    )
    counts = exact_link_counts(points, points.where("node < 30"), 0.93, block_size=2)
    assert_same_rows(counts, [(n, 1) for n in range(30)])


@pytest.mark.parametrize("space_size", [10**3, 10**6, 10**7, 10**9])
def test_pairs_at_threshold_share_a_leaf_in_retry_trees_at_any_scale(space_size):
    def get_leaf_ids(vectors):
        [leaves] = nn_descent._assign_leaves(
            NNDescentConfig(), 1, make_points_table(vectors, space_size).to_batches()[0]
        )
        return leaves[-1].reshape(len(vectors), -1)

    left, right = map(get_leaf_ids, make_pairs_with_cosine(0.93, 1000))
    assert (left == right).any(axis=1).mean() >= 0.995


def test_splits_oversized_leaf_without_missing_pairs(spark, monkeypatch):
    # Understate space_size so that all points start in a single leaf.
    points = spark.createDataFrame(
        make_points_table(
            np.concatenate(make_pairs_with_cosine(0.95, 50)), space_size=4
        )
    )
    points = points.drop("mean")
    config = NNDescentConfig(leaf_size=8, min_linked_probes=1)
    compare_spy = Mock(wraps=nn_descent._compare)
    monkeypatch.setattr(nn_descent, "_compare", compare_spy)
    links, _, _ = nn_descent._find_links(points, config)
    assert links.count() == 100
    leaf_sizes = (
        compare_spy.call_args_list[0].args[0].groupBy("tree", "cell").count().collect()
    )
    assert max(size for *_, size in leaf_sizes) <= 32


def test_isolates_invalid_vectors_and_links_duplicates(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0, 0], [1, None], [1, nan], [1, inf], [-inf, 1]]
    singletons = [(20 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (40, [1, 0], None),
        (41, [1, 0], None),
        (42, [1, 0], 2),
        (43, [1, 0, 0], 1),
    ]
    duplicates = [
        (3, [1, 0], 1),
        (4, [1, 0], 1),
        (5, [1e300, 1e290], 1),
        (6, [1e-300, 0], 1),
    ]
    rows = [*singletons, *duplicates, duplicates[1], (None, [1, 0], 1)]
    embeddings = with_clashing_columns(
        spark.createDataFrame(make_embeddings_table(rows)), "node", "kept"
    )
    expected = [(n, 0, n, True) for n, _, _ in [*singletons, rows[-1]]]
    expected += [(n, 3, 3, n == 3) for n in (3, 4, 4, 5, 6)]
    assert_same_rows(
        find_embedding_duplicates(embeddings).drop(*DIAGNOSTIC_COLUMNS), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(
        spark.createDataFrame(make_embeddings_table([]))
    ).isEmpty()
