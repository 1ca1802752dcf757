"""Equi-joins that handle large lookup tables and skewed join keys.

Lookups grow with the data, so each is measured before it is broadcast. Adaptive query execution
splits a skewed join only if both inputs are plain shuffles, and never splits a full outer join,
so these joins salt hot keys explicitly. The chosen join strategy never changes the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from scrapledger.functions.numbers import null_safe_hash
from scrapledger.operators.frames import get_rows_per_task, scoped_task_sizing
from scrapledger.session import run_concurrently

# Session settings and their defaults: the maximum size of a broadcast lookup, and the minimum
# number of rows before a hot key gets an additional salt.
BROADCAST_BYTES_SETTING = "spark.scrapledger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
SALT_ROWS_SETTING = "spark.scrapledger.minRowsPerSalt"
DEFAULT_SALT_ROWS = 50_000

# Keys are counted per hash bucket, which bounds the histogram size regardless of key cardinality.
_BUCKETS_PER_TASK = 16
_MAX_BUCKETS = 65_536
# Number of buckets for a histogram computed before the task count is known.
_SIZING_BUCKETS = 1024
_FIELD_OVERHEAD_BYTES = 24
# Salt grid cells are hash-partitioned, so the load is balanced only if each task gets several.
_CELLS_PER_TASK = 8
_MAX_NAMED_VALUES = 1000


def total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the uncompressed size of ``rows`` in bytes."""
    row_text = concat_ws("", *[col(name).cast("string") for name in rows.columns])
    row_bytes = octet_length(row_text) + _FIELD_OVERHEAD_BYTES * len(rows.columns)
    return coalesce(F.sum(row_bytes), lit(0))


def fits_broadcast(lookup: DataFrame, n_bytes: int | None = None) -> bool:
    """Check whether ``lookup`` is within the broadcast threshold, measuring its size if needed."""
    if n_bytes is None:
        n_bytes = lookup.agg(total_bytes(lookup)).first()[0]
    return n_bytes <= _get_int_conf(
        lookup, BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    n_bytes: int | None = None,
    strategy: str = "merge",
    n_tasks: int | None = None,
) -> DataFrame:
    """Broadcast-join the lookup if it fits, otherwise salt hot keys as :func:`balanced_join` does.

    ``how`` is inner, left, left_semi or left_anti. ``n_bytes`` is the lookup's
    :func:`total_bytes`, if already known. ``strategy`` is the join hint for a shuffled lookup:
    with 'merge' each task sorts its partition of the facts, and with 'shuffle_hash' it holds only
    its partition of the lookup in memory. ``n_tasks`` is the minimum number of partitions for a
    shuffle join; Spark does not coalesce them.
    """
    if n_bytes is not None and fits_broadcast(lookup, n_bytes):
        return facts.join(broadcast(lookup), list(on), how)
    return _choose_join_strategy(facts, [lookup], list(on), how, strategy, n_tasks)(
        facts
    )


def push_down_key_filter(scan: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter a scan so a later join with ``keys_df`` skips non-matching files and row groups.

    Uses an IN filter when ``column`` has few distinct values in ``keys_df``, and a min/max range
    filter otherwise. No matching row is dropped.
    """
    values = [
        value
        for (value,) in keys_df.select(column).distinct().take(_MAX_NAMED_VALUES + 1)
    ]
    if len(values) <= _MAX_NAMED_VALUES:
        return scan.where(col(column).isin(values))
    return scan.where(
        col(column).between(*keys_df.agg(F.min(column), F.max(column)).first())
    )


def join_lookups(facts: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join several lookups, given as a mapping from join key to lookup table.

    Most lookup rows may be unused, so a lookup that is too large to broadcast is pruned to the
    keys in the facts and measured again. Every strategy is chosen from the original facts, so
    that no measurement triggers an earlier join.
    """

    def plan_join(key: str) -> Callable[[DataFrame], DataFrame]:
        pruned_lookup = lookups[key].join(facts.select(key).distinct(), key)
        return _choose_join_strategy(
            facts, [lookups[key], pruned_lookup], [key], "left"
        )

    join_fns = run_concurrently(
        facts.sparkSession, [partial(plan_join, key) for key in lookups]
    )
    return reduce(lambda rows, join_fn: join_fn(rows), join_fns, facts)


def balanced_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two large tables, salting the left side's hot keys across several tasks.

    ``right`` should have few rows per key. ``how`` is inner, left, left_semi or left_anti.
    """
    return _salted_join(left, right, on, how, _find_hot_buckets(left, on))


def balanced_full_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a full outer join, salting keys that dominate the output across a two-dimensional grid.

    A key with m left and n right rows produces m * n rows, so it can be hot even with few rows on
    either side.
    """
    on, grids = list(on), _compute_salt_grids(left, right, on)
    if not grids:
        return left.join(right, on, "full")
    is_hot = null_safe_hash(on).isin(list(grids))
    joined = left.where(~is_hot).join(right.where(~is_hot), on, "full")

    # A replicated row may match in one cell but not another, so unmatched rows are found with
    # separate anti joins. There are no more hot keys than tasks, so they are safe to broadcast.
    left = left.where(is_hot)
    right = right.where(is_hot)
    n_grid_rows, n_grid_columns = (
        map_from_arrays(lit(list(grids)), lit(list(sizes)))[null_safe_hash(on)]
        for sizes in zip(*grids.values(), strict=True)
    )
    salted_left = _salt_on_grid(
        left, on, {"_row": n_grid_rows, "_column": n_grid_columns}
    )
    salted_right = _salt_on_grid(
        right, on, {"_column": n_grid_columns, "_row": n_grid_rows}
    )
    for part in (
        salted_left.join(salted_right.hint("merge"), [*on, "_row", "_column"]).drop(
            "_row", "_column"
        ),
        left.join(broadcast(right.select(*on).distinct()), on, "left_anti"),
        right.join(broadcast(left.select(*on).distinct()), on, "left_anti"),
    ):
        joined = joined.unionByName(part, allowMissingColumns=True)
    return joined


def hot_key_condition(rows: DataFrame, on: Sequence[str]) -> Column | None:
    """Return a predicate matching the keys in hot buckets of ``rows``, or None without skew."""
    hot = list(_find_hot_buckets(rows, on))
    return _hash_bucket(rows, on).isin(hot) if hot else None


@contextmanager
def aggregated_within(
    rows: DataFrame,
    on: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    weight: int,
) -> Iterator[DataFrame]:
    """Yield the result of ``aggregate`` in a context with tasks sized to compute it.

    Every grouping in ``aggregate`` must include ``on``. When nearly every row is its own group,
    partial aggregates are larger than the input, so the raw rows are repartitioned by ``on`` once
    for all groupings. Only hot keys with too many rows for one task use Spark's default plan,
    which aggregates them map-side and distributes their groups.

    A single scan counts the rows and detects hot keys. See ``scoped_task_sizing`` for ``weight``.
    """
    bucket = pmod(xxhash64(*on), _SIZING_BUCKETS)
    counts = dict(rows.groupBy(bucket).count().collect())
    # All buckets grow with the table, so detect hot keys by their excess over the smallest bucket.
    min_count = min(counts.get(bucket_id, 0) for bucket_id in range(_SIZING_BUCKETS))
    hot = [
        bucket_id
        for bucket_id, n in counts.items()
        if (n - min_count) * weight > get_rows_per_task(rows)
    ]
    is_hot = bucket.isin(hot) if hot else lit(False)
    with scoped_task_sizing(rows, weight=weight, n_rows=sum(counts.values())):
        result = aggregate(
            rows.where(~is_hot).repartition(_get_shuffle_partitions(rows), *on)
        )
        yield result.unionByName(aggregate(rows.where(is_hot))) if hot else result


def find_unmatched_keys(
    aggregated: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the aggregated rows whose key is missing from the lookup.

    Uses a left outer join because the optimizer may push an anti join below the aggregation,
    where it would shuffle every input row by a low-cardinality key.
    """
    lookup_keys = lookup.select(*on).distinct().withColumn("_is_listed", lit(True))
    joined = aggregated.join(lookup_keys, list(on), "left")
    return joined.where(col("_is_listed").isNull()).drop("_is_listed")


def _choose_join_strategy(
    facts: DataFrame,
    candidates: Sequence[DataFrame],
    on: list[str],
    how: str,
    strategy: str = "merge",
    n_tasks: int | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return a broadcast or salted join function for rows with the same keys as ``facts``.

    ``candidates`` are interchangeable versions of a lookup; the first that fits is broadcast.
    """
    broadcast_lookup = next(filter(fits_broadcast, candidates), None)
    if broadcast_lookup is not None:
        return lambda rows: rows.join(broadcast(broadcast_lookup), on, how)
    # The hint prevents Spark from auto-broadcasting the lookup based on its compressed size.
    hinted_lookup = candidates[0].hint(strategy)
    hot = _find_hot_buckets(facts, on)
    return lambda rows: _salted_join(rows, hinted_lookup, on, how, hot, n_tasks)


def _get_int_conf(rows: DataFrame, name: str, default: int) -> int:
    return int(rows.sparkSession.conf.get(name, str(default)))


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _hash_bucket(rows: DataFrame, on: Sequence[str]) -> Column:
    n_buckets = min(_BUCKETS_PER_TASK * _get_shuffle_partitions(rows), _MAX_BUCKETS)
    return pmod(xxhash64(*on), lit(n_buckets)).cast("int")


def _find_hot_buckets(rows: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map each hash bucket above the per-task row threshold to the number of salts it needs."""
    counts = dict(rows.groupBy(_hash_bucket(rows, on)).count().collect())
    avg_rows_per_task = sum(counts.values()) / _get_shuffle_partitions(rows)
    threshold = max(
        avg_rows_per_task, _get_int_conf(rows, SALT_ROWS_SETTING, DEFAULT_SALT_ROWS)
    )
    return {
        bucket: math.ceil(n / threshold)
        for bucket, n in counts.items()
        if n > threshold
    }


def _compute_salt_grids(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> dict[int, tuple[int, int]]:
    """Map the hash of each key above the per-task cost threshold to its grid's (rows, columns)."""
    can_match = least(lit(True), *[col(name).isNotNull() for name in on])
    key_dfs = [
        rows.select(
            null_safe_hash(on).alias("key"), can_match.alias("can_match"), lit(is_left)
        )
        for rows, is_left in ((left, True), (right, False))
    ]
    sizes = (
        key_dfs[0]
        .union(key_dfs[1])
        .toDF("key", "can_match", "is_left")
        .groupBy("key", "can_match")
    )
    sizes = sizes.agg(
        count_if("is_left").alias("m"), count_if(~col("is_left")).alias("n")
    )
    m = col("m")
    n = col("n")
    min_salt_rows = _get_int_conf(left, SALT_ROWS_SETTING, DEFAULT_SALT_ROWS)
    join_cost = greatest(when(col("can_match"), m.cast("double") * n), m + n)

    # All keys that are too small to salt are aggregated into a single row with a null key.
    grouped = sizes.groupBy(when(join_cost > min_salt_rows, struct("key", m, n)))
    top_keys = (
        grouped.agg(F.sum(join_cost).alias("size"))
        .orderBy(desc("size"))
        .take(_get_shuffle_partitions(left) + 1)
    )
    threshold = max(
        sum(size for _, size in top_keys) / _get_shuffle_partitions(left), min_salt_rows
    )
    grids = {}
    for key_stats, size in top_keys:
        if key_stats and size > threshold:
            n_cells = _CELLS_PER_TASK * size / threshold
            n_grid_rows = min(
                n_cells, math.sqrt(n_cells * max(key_stats.m, 1) / max(key_stats.n, 1))
            )
            grids[key_stats.key] = math.ceil(n_grid_rows), math.ceil(
                n_cells / math.ceil(n_grid_rows)
            )
    return grids


def _salt_on_grid(
    rows: DataFrame, on: Sequence[str], sizes: Mapping[str, Column]
) -> DataFrame:
    """Salt rows along the grid's first axis, replicate them along the second and partition by cell.

    Duplicate rows are counted and the count is split across salts, so they are distributed too and
    task retries are deterministic. The explicit partition count stops Spark from coalescing.
    """
    (salt_axis, n_salts), (replica_axis, n_replicas) = sizes.items()
    salt_offset = explode(sequence(lit(0), least("_n", n_salts) - 1))
    return (
        rows.groupBy(*rows.columns)
        .agg(count("*").alias("_n"))
        .withColumn("_lot", salt_offset)
        .withColumn(
            salt_axis, pmod(F.hash(*rows.columns) + col("_lot"), n_salts).cast("int")
        )
        .withColumn("_n", ceil((col("_n") - col("_lot")) / n_salts))
        .withColumn(replica_axis, explode(sequence(lit(0), n_replicas - 1)))
        .repartition(_get_shuffle_partitions(rows), *on, "_row", "_column")
        .withColumn("_lot", explode(array_repeat(lit(True), col("_n").cast("int"))))
        .drop("_n", "_lot")
    )


def _salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    on: Sequence[str],
    hot: Mapping[int, int],
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Give each hot row of ``skewed_df`` one salt and copy those of ``replicated_df`` per salt."""
    n_salts_by_bucket = map_from_arrays(
        lit(list(hot)).cast("array<int>"), lit(list(hot.values())).cast("array<int>")
    )
    n_salts = coalesce(
        try_element_at(n_salts_by_bucket, _hash_bucket(skewed_df, on)), lit(1)
    )
    # Hashing the input partition id distributes even duplicate rows. Unlike a random salt, neither
    # it nor the row content depends on row order, so a retried task assigns the same salts.
    hashable_columns = [
        column for column, dtype in skewed_df.dtypes if "map<" not in dtype
    ]
    return (
        skewed_df.withColumn(
            name, pmod(F.hash(spark_partition_id(), *hashable_columns), n_salts)
        ),
        replicated_df.withColumn(name, explode(sequence(lit(0), n_salts - 1))),
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    hot: Mapping[int, int],
    n_tasks: int | None = None,
) -> DataFrame:
    if not hot:
        return _join_with_min_partitions(left, right, on, how, n_tasks)
    left, right = _salt(left, right, on, hot, "_salt")
    return _join_with_min_partitions(left, right, [*on, "_salt"], how, n_tasks).drop(
        "_salt"
    )


def _join_with_min_partitions(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, n_tasks: int | None
) -> DataFrame:
    """Join with at least ``n_tasks`` partitions, if given; the join key types must then match.

    Each row's partition id is added to the join key. Spark would override a plain repartition
    whenever it rewrites a join key, such as one that is constant on one side.
    """
    if n_tasks is None:
        return left.join(right, list(on), how)
    n_tasks = max(n_tasks, _get_shuffle_partitions(left))
    partition_id = pmod(xxhash64(*on), lit(n_tasks)).cast("int")
    left, right = (
        side.withColumn("_task", partition_id).repartitionById(n_tasks, "_task")
        for side in (left, right)
    )
    return left.join(right, [*on, "_task"], how).drop("_task")
