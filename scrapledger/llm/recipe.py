"""Production settings shared by the standalone queries and the corpus pipeline."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, size
from pyspark.sql.types import IntegralType

from scrapledger.llm.fertility import assess_quality
from scrapledger.llm.mixing import count_tokens_by_cell, mix, compute_tempered_targets
from scrapledger.llm.packing import chunk_documents
from scrapledger.llm.pseudonyms import pseudonymize
from scrapledger.llm.topics import with_topics, split_on_whitespace
from scrapledger.llm.vocabulary import resolve_vocabulary_path

# Vocabulary file names, relative to TOKENIZER_DIR.
BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_BPE = "piece_bpe_32k.model"

SEQUENCE_TOKENS = 2048
MIX_DIMENSIONS = ("topic", "lang", "source")
MIX_EXPONENT = 0.7
MIX_TOKEN_SHARE = 0.6

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONF_KEY = "spark.scrapledger.pseudonyms.secret"
_INSECURE_DEFAULT_KEY = "for trial runs only"

log = logging.getLogger(__name__)


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics and the quality filter result to each document."""
    return assess_quality(
        docs,
        resolve_vocabulary_path(MULTILINGUAL_RANKS),
        resolve_vocabulary_path(PIECE_BPE),
    )


def pseudonymize_documents(docs: DataFrame) -> DataFrame:
    """Pseudonymize documents with the session's key, falling back to an insecure public default."""
    key = docs.sparkSession.conf.get(SECRET_CONF_KEY, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONF_KEY
        )
    return pseudonymize(docs, (key or _INSECURE_DEFAULT_KEY).encode())


def with_sampling_mix(docs: DataFrame) -> DataFrame:
    """Add sampling columns for a data mix that rebalances sources, languages and topics.

    Existing ``topic`` and integer ``n_tokens`` columns are used as is. Otherwise, topics are
    learned from the text and the word count is used as the token count.
    """
    column_types = {field.name: field.dataType for field in docs.schema}
    enriched_df = docs if "topic" in column_types else with_topics(docs)
    if not isinstance(column_types.get("n_tokens"), IntegralType):
        n_words = (
            size(split_on_whitespace("text"))
            if "topic" in column_types
            else col("n_words")
        )
        enriched_df = enriched_df.withColumn("n_tokens", n_words.cast("bigint"))
    cell_counts = count_tokens_by_cell(enriched_df, MIX_DIMENSIONS)
    return mix(
        enriched_df,
        compute_tempered_targets(cell_counts, MIX_EXPONENT),
        MIX_TOKEN_SHARE,
        cells=cell_counts,
    )


def pieces(docs: DataFrame) -> DataFrame:
    """Split documents into chunks that fit in a sequence, with token IDs and their checksum."""
    chunks_df = chunk_documents(
        docs, resolve_vocabulary_path(BYTE_BPE), SEQUENCE_TOKENS, end_id=0
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))
