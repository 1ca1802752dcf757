"""Queries that run each operator with production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` and ``embeddings.parquet``. Large outputs, such as token
IDs and deduplicated text, are summarized by size and checksum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    try_divide,
)

from scrapledger.llm import recipe
from scrapledger.llm.bpe_codec import decode_ids, encode_texts
from scrapledger.llm.divergence import source_divergence
from scrapledger.llm.frames import to_utf8_bytes
from scrapledger.llm.minhash import MinHashConfig, near_duplicates
from scrapledger.llm.nn_descent import NNDescentConfig, find_embedding_duplicates
from scrapledger.llm.packing import pack_pieces
from scrapledger.llm.recipe import BYTE_BPE, SEQUENCE_TOKENS, WORD_BPE
from scrapledger.llm.repeats import remove_repeats
from scrapledger.llm.sharding import write_shards
from scrapledger.llm.token_counts import count_tokens
from scrapledger.llm.token_files import read_token_files, write_token_files
from scrapledger.llm.vocabulary import resolve_vocabulary_path
from scrapledger.session import work_folder


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back and summarize each document."""
    output_dir = work_folder(spark, "tokens")
    write_token_files(
        documents(spark, data_dir),
        output_dir,
        resolve_vocabulary_path(WORD_BPE),
        end_id=2,
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as 16 size-balanced shards and return each document's shard and slot."""
    sharded_df = write_shards(
        documents(spark, data_dir), work_folder(spark, "shards"), n_shards=16
    )
    return sharded_df.select(
        "doc_id",
        "size",
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding a 512-token context window."""
    return count_tokens(
        documents(spark, data_dir), resolve_vocabulary_path(BYTE_BPE)
    ).select(
        "doc_id",
        length(to_utf8_bytes("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > 512).alias("over_limit"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and report the removed spans per document.

    A duplicated passage of about fifty words often falls below that threshold and is retained.
    To identify documents with such passages, ``n_repeated`` counts the bytes in duplicate
    substrings of at least 250 bytes.
    """
    n_repeated = aggregate(
        "repeated_spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    n_bytes = length(to_utf8_bytes("text")).cast("bigint")
    n_removed = n_bytes - length("kept_bytes")
    return remove_repeats(
        documents(spark, data_dir), min_length=400, report_length=250
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        coalesce(try_divide(n_removed, n_bytes), lit(0.0)).alias("removed_share"),
        "removed_spans",
        n_repeated.cast("bigint").alias("n_repeated"),
        (size("repeated_spans") > 0).alias("has_repeats"),
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a similarity threshold of 0.8."""
    return near_duplicates(
        documents(spark, data_dir), MinHashConfig(shingle_words=4, threshold=0.8)
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster near-duplicate vectors within each label at a cosine threshold of 0.93."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return find_embedding_duplicates(embeddings, NNDescentConfig(threshold=0.93))


def fertility_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filters."""
    return recipe.with_quality_metrics(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_for",
        "script",
        "chars_per_token",
        "byte_fallback_share",
        "token_entropy",
    )


def feistel_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and count the replacements per PII type."""
    return recipe.pseudonymize_documents(documents(spark, data_dir))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return each chunk's sequence and offset."""
    return pack_pieces(
        recipe.pieces(documents(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stratum, calibrated probability, sampled flag and target gap."""
    return recipe.with_sampling_mix(documents(spark, data_dir)).select(
        "doc_id",
        "source",
        "lang",
        "topic",
        "n_tokens",
        "probability",
        "sampled",
        "target_gap",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token IDs and decoded text."""
    vocabulary_path = resolve_vocabulary_path(WORD_BPE)
    return decode_ids(
        encode_texts(documents(spark, data_dir), vocabulary_path), vocabulary_path
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from same-language sources and 50 most distinctive terms."""
    return source_divergence(documents(spark, data_dir))
