"""Test prefix sums and shard assignment against a sequential scan of the sorted rows."""

import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from scrapledger.llm import queries
from scrapledger.llm.prefix_sums import KeyRanges, PrefixSums
from scrapledger.llm.sharding import assign_shards, write_shards
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_text, read_texts, with_clashing_columns


@pytest.mark.parametrize(
    "key", ["-id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN id END"]
)
def test_prefix_sums_use_balanced_partitions_and_one_shuffle_despite_skew(
    spark, capsys, key
):
    df = spark.range(3000).selectExpr(f"{key} AS key", "xxhash64(id) AS tie", "id")
    ranges = KeyRanges(df, col("key"), col("tie"), n_ranges=15)
    result = PrefixSums(df, ranges, {"before": col("id")}).add_to(df)
    result.explain()
    assert capsys.readouterr().out.count("Exchange") == 1

    ids = [row.id for row in df.orderBy("key", "tie").collect()]
    assert_same_rows(
        result.select("id", "before"), zip(ids, accumulate(ids, initial=0))
    )
    partition_sizes = [
        n for _, n in result.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 15 and max(partition_sizes) < 2 * 200


def test_balanced_shards(spark, corpus):
    texts = {
        doc_id: text.encode() for doc_id, text in sorted(read_texts(corpus).items())
    }
    total, offset, shard_counts, expected = (
        sum(map(len, texts.values())) + len(texts),
        0,
        Counter(),
        [],
    )
    for doc_id, text in texts.items():
        size = len(text) + 1
        shard = sum(
            16 * (offset + size / 2) > total * boundary for boundary in range(1, 16)
        )
        expected.append(
            (doc_id, size, zlib.crc32(text), "bytes", shard, shard_counts[shard], None)
        )
        offset, shard_counts[shard] = offset + size, shard_counts[shard] + 1
    assert_same_rows(queries.balanced_shards(spark, corpus), expected)


def test_written_shards_are_ordered_and_balanced(spark, tmp_path):
    texts = [generate_text(seed, seed % 50) for seed in range(600)]
    write_shards(
        documents(spark, texts).orderBy("text"), str(tmp_path / "out"), n_shards=4
    )
    shards = [
        pq.read_table(sorted(shard_dir.glob("*.parquet"))).to_pylist()
        for shard_dir in sorted((tmp_path / "out").glob("shard=*"))
    ]
    assert [row["text"] for rows in shards for row in rows] == texts
    sizes = [sum(row["size"] for row in rows) for rows in shards]
    assert sizes == pytest.approx([sum(sizes) / 4] * 4, abs=max(map(len, texts)) + 1)


@pytest.mark.parametrize(
    ("n_shards", "places"),
    [(1, [(0, 0), (0, 1), (0, 2), (0, 3)]), (6, [(0, 0), (1, 0), (2, 0), (4, 0)])],
)
def test_sharding_preserves_null_ids_duplicate_rows_and_extra_columns(
    spark, n_shards, places
):
    rows = [(None, "x"), (1, "a"), (1, "a"), (2, "bcdef")]
    docs = with_clashing_columns(
        documents(spark, rows[::-1]), "size", "shard", "_row", "_range"
    )
    sharded = assign_shards(docs, n_shards)
    assert sharded.columns == [*docs.columns, "slot"]
    expected = [(*row, *assignment, "theirs") for row, assignment in zip(rows, places)]
    assert_same_rows(
        sharded.select("doc_id", "text", "shard", "slot", "_row"), expected
    )


def test_distinct_texts_with_same_id_get_contiguous_slots(spark):
    docs = documents(spark, [(1, generate_text(seed, seed % 9)) for seed in range(200)])
    assignments = sorted(assign_shards(docs, 5).select("shard", "slot").collect())
    sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(5) for slot in range(sizes[shard])
    ]
