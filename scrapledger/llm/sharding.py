"""Split a corpus into contiguous shards of nearly equal byte size using global prefix sums."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, length, lit, xxhash64

from scrapledger.llm.frames import long_array_literal, unique_column_name, to_utf8_bytes
from scrapledger.llm.prefix_sums import KeyRanges, PrefixSums, count_below
from scrapledger.session import stored


def assign_shards(
    docs: DataFrame, n_shards: int, order_by: str = "doc_id"
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (the document's zero-based index within its shard).

    A document's size is the UTF-8 length of its ``text`` plus one for a separator, so a null or
    empty text has size 1. Documents are ordered by the integer column ``order_by``, their total
    byte range is split into equal intervals, and each document is assigned to the interval
    containing its midpoint. Shard sizes differ from the mean by at most the size of the largest
    document; a document larger than a shard may leave a shard empty. Order by a hash to randomize
    the shards.

    Null keys sort first. Ties are broken by a hash of the text, and duplicate rows each get their
    own slot. Texts are shuffled once, across all tasks regardless of the shard count, and the
    output is sorted.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    key_col, tiebreak_col, offset_col, row_col = (
        unique_column_name(docs, name) for name in ("key", "tie", "offset", "row")
    )
    size = col("size")
    n_bytes = length(to_utf8_bytes("text")).cast("bigint")
    docs_with_size = docs.withColumns(
        {key_col: col(order_by), tiebreak_col: xxhash64("text"), "size": n_bytes + 1}
    )
    sizes_df = stored(docs_with_size.select(key_col, tiebreak_col, "size"), "sizes")
    key_ranges = KeyRanges(sizes_df, col(key_col), col(tiebreak_col))
    prefix_sums = PrefixSums(sizes_df, key_ranges, {offset_col: size, row_col: lit(1)})

    # Double the offsets so that document midpoints are integers.
    boundaries = [
        2 * prefix_sums.total(offset_col) * i // n_shards for i in range(1, n_shards)
    ]
    shard = count_below(boundaries, 2 * col(offset_col) + size)
    shard_counts = dict(
        prefix_sums.add_to(sizes_df).groupBy(shard.alias("shard")).count().collect()
    )
    shard_start_rows = accumulate(
        (shard_counts.get(shard_id, 0) for shard_id in range(n_shards)), initial=0
    )

    sharded_df = prefix_sums.add_to(docs_with_size).withColumn("shard", shard)
    slot = col(row_col) - get(long_array_literal(shard_start_rows), "shard")
    return sharded_df.withColumn("slot", slot).drop(
        key_col, tiebreak_col, offset_col, row_col
    )


def write_shards(
    docs: DataFrame, folder: str, n_shards: int, order_by: str = "doc_id"
) -> DataFrame:
    """Write the result of :func:`assign_shards` to ``folder/shard=<n>`` and read it back.

    Reading a shard's files in filename order yields its rows in slot order. The write fails if
    ``folder`` already exists.
    """
    sharded_df = assign_shards(docs, n_shards, order_by)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(folder)
