"""Cluster countries into peer groups by their mean recycling and recovery rates."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from scrapledger.operators.gold import filter_non_anomalous
from scrapledger.session import materialize

_FEATURE_COLUMNS = ("mean_recycling", "mean_recovery")
_POINTS_PER_PARTITION = 1_000_000
_MIN_PARTITIONS = 8
_CLUSTER_TYPE = (
    "struct<cluster_no: int, centre_recycling: double, centre_recovery: double>"
)

# K-means can produce an empty cluster, in which case it is retried with the next seed.
_SEEDS = range(10)


def cluster_countries(gold: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each country's mean non-anomalous rates and its k-means cluster.

    Clusters are numbered in ascending order of their centres. There are fewer than ``n_clusters``
    clusters only if there are fewer distinct points.
    """
    mean_rates = materialize(
        filter_non_anomalous(gold)
        .dropna(subset="recovery_rate")
        .groupBy("geo")
        .agg(
            avg("recycling_rate").alias(_FEATURE_COLUMNS[0]),
            avg("recovery_rate").alias(_FEATURE_COLUMNS[1]),
        )
    )
    clustered, centres = _fit_kmeans(mean_rates, n_clusters)
    return clustered.withColumn("group", _predicted_cluster(centres)).select(
        "geo", *_FEATURE_COLUMNS, "group.*"
    )


def _fit_kmeans(mean_rates: DataFrame, n_clusters: int) -> tuple[DataFrame, list[Row]]:
    """Fit k-means and return the points with a ``prediction`` column, and the cluster centres."""
    n_points, n_distinct = mean_rates.agg(
        count("*"), count_distinct(*_FEATURE_COLUMNS)
    ).first()
    n_clusters = min(n_clusters, n_distinct)
    if n_clusters < 2:
        clustered = mean_rates.withColumn("prediction", lit(0))
        return clustered, _compute_centres(clustered)

    # Initialization samples by row position, so partition and sort deterministically to keep
    # reruns reproducible.
    points = mean_rates.withColumn(
        "features", array_to_vector(array(*_FEATURE_COLUMNS))
    )
    n_partitions = max(_MIN_PARTITIONS, n_points // _POINTS_PER_PARTITION)
    partitioned = points.repartition(n_partitions, "geo").sortWithinPartitions("geo")
    for seed in _SEEDS:
        model = KMeans(k=n_clusters, seed=seed, initSteps=2 + seed, maxIter=100).fit(
            partitioned
        )
        clustered = model.transform(points)
        centres = _compute_centres(clustered)
        if len(centres) == n_clusters:
            return clustered, centres
    raise RuntimeError(f"k-means found no {n_clusters} non-empty groups")


def _compute_centres(clustered: DataFrame) -> list[Row]:
    return clustered.groupBy("prediction").agg(*map(avg, _FEATURE_COLUMNS)).collect()


def _predicted_cluster(centres: list[Row]) -> Column:
    """Return a struct with the number and centre of each row's predicted cluster."""
    cluster = lit(None).cast(_CLUSTER_TYPE)
    for cluster_no, (prediction, *centre) in enumerate(
        sorted(centres, key=lambda row: row[1:]), start=1
    ):
        fields = struct(lit(cluster_no), *map(lit, centre)).cast(_CLUSTER_TYPE)
        cluster = when(col("prediction") == prediction, fields).otherwise(cluster)
    return cluster
