"""General DataFrame helpers: unions, repartitioning, task sizing and global row numbering."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from scrapledger.datasets import DATASETS, Dataset
from scrapledger.session import changed_settings, materialize

# Approximate maximum number of rows per task in an aggregation or a sort.
ROWS_PER_TASK_SETTING = "spark.scrapledger.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

# monotonically_increasing_id() stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def union_tables(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union tables by column name, prepending the source table name; missing columns are null."""
    tagged_dfs = [
        df.select(lit(name).alias(name_column), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def union_datasets(build: Callable[[Dataset], DataFrame]) -> DataFrame:
    """Union the output of ``build`` for every dataset, prepending a ``dataset`` column."""
    return union_tables(
        {dataset.name: build(dataset) for dataset in DATASETS}, "dataset"
    )


def group_by_hashed_key(df: DataFrame, key_columns: Sequence[str]) -> GroupedData:
    """Group by a long string key, prefixed with its hash to speed up sort-based aggregation.

    Spark sorts the rows to aggregate strings. The hash lets it compare integers, not full keys.
    """
    return df.groupBy(F.hash(*key_columns), *key_columns)


def repartition_for_parsing(df: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition a scan across all cores for rows that are expensive to process, like documents.

    Text compresses so well that a single file split can take minutes to parse. A scan that
    already has enough partitions is returned unchanged, so large inputs are never shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= n_cores
        else df.repartition(n_cores, *key_columns)
    )


def get_rows_per_task(df: DataFrame) -> int:
    """Return the session's configured row limit per task."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )


def scoped_task_sizing(
    *tables: DataFrame, weight: int = 1, n_rows: int | None = None
) -> AbstractContextManager[None]:
    """Return a context manager that scales scan and shuffle parallelism to the tables' row count.

    Spark sizes tasks by compressed bytes. An observation takes a few bytes in Parquet but hundreds
    in memory, so one split can exceed a task's memory. The row count is multiplied by ``weight``.
    A scan cannot be split below row group granularity. The settings apply to the whole session
    while the context is active. The tables are counted unless ``n_rows`` is given.
    """
    spark = tables[0].sparkSession
    if n_rows is None:
        n_rows = sum(df.count() for df in tables)
    n_tasks = math.ceil(weight * n_rows / get_rows_per_task(tables[0]))
    if n_tasks <= spark.sparkContext.defaultParallelism:
        return nullcontext()
    partition_settings = (
        "spark.sql.files.minPartitionNum",
        "spark.sql.shuffle.partitions",
    )
    settings = {
        **{
            name: max(n_tasks, int(spark.conf.get(name, "1")))
            for name in partition_settings
        },
        # The minimum split size, and the target size for coalescing shuffle partitions.
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    return changed_settings(spark, settings)


def with_pushdown_barrier(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column behind a pushdown barrier so later filters do not recompute it.

    The optimizer inlines a column's expression into each filter that it pushes down, but it
    cannot push a filter through the generator that produces the column.
    """
    return df.withColumn(name, explode(array(expression)))


def with_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Prepend a ``position`` column with the global 1-based row number in the given order.

    An unpartitioned window would sort all rows in a single task. This uses a range-partitioned
    sort instead, and offsets each partition's row numbers by the row count of those before it.
    """
    row_id = col("_row_id")
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_row_id", monotonically_increasing_id())
    )
    partition_id = shiftright(row_id, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offset = get(lit(list(offsets)).cast("array<bigint>"), partition_id)
    position = offset + row_id.bitwiseAND(2**_ROW_BITS - 1)
    return sorted_df.select(position.alias("position"), *df.columns)
