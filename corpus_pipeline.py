"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the document columns and drop any others. Every stage handles texts of any
length without truncation, and returns an empty result for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from scrapledger.llm import recipe
from scrapledger.llm.minhash import MinHashConfig, drop_near_duplicates
from scrapledger.llm.packing import pack_pieces
from scrapledger.llm.queries import documents
from scrapledger.session import build_session, stored

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
PIECE_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
    "ids",
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts."""
    return recipe.with_quality_metrics(docs).where("kept").select(*DOCUMENT_COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and deduplicate repeated rows.

    Null and blank texts never match as near-duplicates, so they are retained.
    """
    minhash_config = MinHashConfig(shingle_words=5, threshold=0.8)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), minhash_config)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII, preserving all rows, text lengths and nulls."""
    return recipe.pseudonymize_documents(docs).select(*DOCUMENT_COLUMNS)


def sample_to_target_mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample documents to the target mix. A null source or language keeps its token share."""
    return recipe.with_sampling_mix(docs).where("sampled").select(*DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ids, sequence and offset. A null text yields one EOS token."""
    return pack_pieces(recipe.pieces(docs), recipe.SEQUENCE_TOKENS).select(
        *PIECE_COLUMNS
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("pii", hide_personal_data),
    ("mixing", sample_to_target_mix),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing the result of each in turn."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on a directory and write the packed pieces as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    if not spark.conf.get(recipe.SECRET_CONF_KEY, None):
        parser.error(
            f"set {recipe.SECRET_CONF_KEY}, or anyone could undo the pseudonyms"
        )
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
