"""DataFrame helpers, mainly for computing columns and rows with NumPy on the executors."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    from_json,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scrapledger.llm.arrays import (
    SLICE_BYTES,
    chunk_by_size,
    flatten_bytes,
    build_record_batch,
    rebatch_by_group,
)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def to_utf8_bytes(column_name: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return coalesce(col(column_name).cast("binary"), lit(b""))


def long_array_literal(values: Iterable[int]) -> Column:
    """Build an array literal, sent to the JVM as one JSON string rather than element by element."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def deduplicate_documents(docs: DataFrame) -> tuple[DataFrame, Column]:
    """Deduplicate on ``doc_id`` and ``text``, and return the result with a row digest expression.

    The 64-bit digest distinguishes rows that share an id, and null ids from non-null ones. If all
    ids are unique and non-null, the digest is 0 and no text is hashed or shuffled.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs, lit(0).cast("bigint")
    digest_col = unique_column_name(docs, "digest")
    digest = xxhash64(col("doc_id").isNull(), "text")
    return (
        docs.withColumn(digest_col, digest)
        .dropDuplicates(["doc_id", digest_col])
        .drop(digest_col),
        digest,
    )


def left_join_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df`` onto ``rows``.

    ``on`` maps each join key of ``lookup_df`` to the expression it must equal. Unmatched rows get
    nulls, and the existing column order is preserved. ``lookup_df`` grows with the input, so it is
    never broadcast, even if its compressed size makes it look small enough.
    """
    struct_col = unique_column_name(rows, "found")
    conditions = [expr == col(struct_col)[key] for key, expr in on.items()]
    joined = rows.join(
        lookup_df.select(struct("*").alias(struct_col)).hint("merge"),
        conditions,
        "left",
    )
    new_columns = {
        column: col(struct_col)[column]
        for column in lookup_df.columns
        if column not in on
    }
    return joined.withColumns(new_columns).drop(struct_col)


def with_derived_text_columns(
    rows: DataFrame,
    schema: str,
    function_factory: Callable[[], Callable[..., Sequence]],
    *inputs: Column,
) -> DataFrame:
    """Add the columns in ``schema``, computed from a text column and any additional inputs.

    Each task calls ``function_factory`` once. The returned function receives the inputs as Arrow
    arrays, a few megabytes of text at a time, and returns the new columns for those rows.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = function_factory()
        for batch in batches:
            arrays = batch.flatten()
            for start, end in chunk_by_size(
                np.diff(flatten_bytes(arrays[0])[1]), SLICE_BYTES
            ):
                columns = function(*(array[start:end] for array in arrays))
                yield build_record_batch(arrow_schema, columns).to_struct_array()

    # Mark the UDF nondeterministic, or the optimizer re-evaluates it for each filter on its output.
    compute_udf = arrow_udf(compute_columns, output_schema).asNondeterministic()
    struct_col = unique_column_name(rows, "computed")
    input_struct = struct(
        *(column.alias(f"input{i}") for i, column in enumerate(inputs))
    )
    new_columns = {column: col(struct_col)[column] for column in output_schema.names}
    return (
        rows.withColumn(struct_col, compute_udf(input_struct))
        .withColumns(new_columns)
        .drop(struct_col)
    )


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each Arrow batch, emitting one batch per list of columns it yields."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                build_record_batch(arrow_schema, columns) for columns in function(batch)
            )

    return rows.mapInArrow(process_batches, schema)


def map_groups(
    rows: DataFrame,
    key: Sequence[str],
    function: Callable[[pa.RecordBatch, list[tuple[int, int]]], Iterable[Sequence]],
    schema: str,
    route: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Group rows by ``key`` and apply ``function`` to batches of complete groups.

    ``function`` receives a batch and the row range of each group in it. Groups must be bounded in
    size, and the key columns must be non-null integers. ``route`` gives the columns to partition
    by instead of the key; they must be constant within a group.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group_ranges in rebatch_by_group(batches, key):
            yield from (
                build_record_batch(arrow_schema, columns)
                for columns in function(batch, group_ranges)
            )

    partitioned = rows.repartition(*(route or key)).sortWithinPartitions(*key)
    return partitioned.mapInArrow(process_groups, schema)
