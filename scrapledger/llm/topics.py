"""Unsupervised topic clustering over a full corpus, implemented with Spark SQL expressions.

Each document is represented as a set of hashed words weighted by inverse document frequency (IDF).
A random sign projection reduces the dimensionality while approximately preserving distances, and
k-means then clusters each language separately. Sums across rows use integers, so results are
deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    log,
    pmod,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from scrapledger.llm.frames import left_join_lookup, unique_column_name
from scrapledger.operators.joins import lookup_join
from scrapledger.session import stored

_DOCUMENT_KEY = ("id", "digest")
# Fixed-point scale factor for weights and unit vectors.
_RESOLUTION = 1000


@dataclass(frozen=True)
class TopicModel:
    """Clustering parameters: topics per language, hash buckets, dimensions and k-means iterations.

    ``n_buckets`` limits the size of the word weight table, which is broadcast.
    """

    n_topics: int = 8
    n_buckets: int = 2**16
    n_dimensions: int = 32
    n_rounds: int = 5

    def __post_init__(self):
        if (
            min(self.n_topics, self.n_buckets, self.n_rounds) < 1
            or not 0 < self.n_dimensions <= 64
        ):
            raise ValueError(
                "all sizes must be at least 1, and n_dimensions at most 64"
            )


def split_on_whitespace(text_col: str) -> Column:
    """Split a text column on ASCII whitespace, returning an empty array for null."""
    return array_remove(split(coalesce(text_col, lit("")), r"[\x20\x09-\x0D]+"), "")


def with_topics(docs_df: DataFrame, model: TopicModel = TopicModel()) -> DataFrame:
    """Add ``topic`` and ``n_words`` columns computed from the full ``text``.

    Topics are numbered from 0 within each ``lang`` (including null), roughly by descending size.
    Distance ties go to the lower topic number. Null or blank texts get zero words and a null topic.
    Duplicate rows get the same topic.
    """
    key_exprs = {"id": xxhash64("doc_id"), "digest": xxhash64("lang", "text")}
    tokenized_df = docs_df.select(
        *key_exprs.values(), xxhash64("lang"), split_on_whitespace("text")
    )
    buckets = transform("words", lambda word: pmod(F.hash(word), lit(model.n_buckets)))
    bag_of_words_df = tokenized_df.toDF(*key_exprs, "language", "words").withColumns(
        {"n_words": size("words").cast("bigint"), "words": array_distinct(buckets)}
    )
    points_df = stored(
        _embed_documents(stored(bag_of_words_df, "bags"), model), "points"
    )

    topics_df = points_df.withColumn("topic", pmod("digest", lit(model.n_topics)))
    for _ in range(model.n_rounds):
        topics_df = _assign_nearest_topic(
            points_df, stored(_compute_topic_centres(topics_df, model), "centres")
        )
    lookup_df = stored(topics_df.select(*key_exprs, "topic", "n_words"), "topics")
    # Precompute the join key so that the text is shuffled only if the caller selects it.
    key_col = unique_column_name(docs_df, "key")
    keyed_df = docs_df.withColumn(key_col, array(*key_exprs.values()))
    joined_df = left_join_lookup(
        keyed_df, lookup_df, {name: col(key_col)[i] for i, name in enumerate(key_exprs)}
    )
    return joined_df.withColumn("n_words", coalesce("n_words", lit(0))).drop(key_col)


def _embed_documents(bag_of_words_df: DataFrame, model: TopicModel) -> DataFrame:
    """Compute the projected ``vector`` for each distinct document with at least one word."""
    doc_words_df = bag_of_words_df.withColumn("word", explode("words"))
    idf = ceil(_RESOLUTION * log(lit(bag_of_words_df.count() + 1) / count("*")))
    weights_df = doc_words_df.groupBy("word").agg(
        idf.alias("weight"), xxhash64("word").alias("signs")
    )
    sum_exprs = [
        f"sum(weight * (2 * getbit(signs, {dim}) - 1))"
        for dim in range(model.n_dimensions)
    ]
    norm = sqrt(aggregate("sums", lit(1.0), lambda acc, x: acc + x**2))
    vector = transform("sums", lambda x: (x / col("length") * _RESOLUTION).cast("int"))
    return (
        doc_words_df.join(broadcast(weights_df), "word")
        .groupBy(*_DOCUMENT_KEY, "language", "n_words")
        .agg(expr(f"array({', '.join(sum_exprs)})").alias("sums"))
        .withColumn("length", explode(array(norm)))
        .select(*_DOCUMENT_KEY, "language", "n_words", vector.alias("vector"))
    )


def _compute_topic_centres(topics_df: DataFrame, model: TopicModel) -> DataFrame:
    """Return each language's topic centroids as ``centres``, by descending cluster size."""
    mean_exprs = [
        f"int(sum(vector[{dim}]) div count(*))" for dim in range(model.n_dimensions)
    ]
    centroids_df = topics_df.groupBy("language", "topic").agg(
        count("*").alias("n"), expr(f"array({', '.join(mean_exprs)})").alias("centre")
    )
    sorted_by_size = sort_array(collect_list(struct("n", "centre")), asc=False)
    return centroids_df.groupBy("language").agg(
        sorted_by_size["centre"].alias("centres")
    )


def _assign_nearest_topic(points_df: DataFrame, centroids_df: DataFrame) -> DataFrame:
    def squared_distance(centroid: Column) -> Column:
        diffs = zip_with("vector", centroid, lambda x, y: x - y)
        return aggregate(diffs, lit(0), lambda acc, x: acc + x * x)

    distances = transform(
        "centres", lambda centroid, i: struct(squared_distance(centroid), i.alias("n"))
    )
    joined_df = lookup_join(points_df, centroids_df, ["language"], "inner")
    return joined_df.withColumn("topic", array_min(distances)["n"]).drop("centres")
