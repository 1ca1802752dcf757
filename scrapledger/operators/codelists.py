"""Extract components, codes and labels from parsed structure documents.

``structures`` is the output of ``sources.structure_xml.parse_structures``. A few code lists occur
in nearly every document, so cross-document logic uses aggregations rather than windows
partitioned by code list, which would be skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from scrapledger.functions.arrays import (
    has_name_in_language,
    get_localized_label,
    deduplicate_by_id,
)

LABEL_LANGUAGE = "en"
DEFAULT_LANGUAGES = ("en", "de", "fr")


def components(structures: DataFrame) -> DataFrame:
    """Return each document's components and their code list ids, keeping the last duplicate id."""
    deduplicated = structures.select(
        "doc_id", "dataflow", inline(deduplicate_by_id(_coded_components()))
    )
    return deduplicated.withColumnRenamed("id", "component_id")


def documents_without_components(structures: DataFrame) -> DataFrame:
    """Return documents that reference no code list: stubs, error pages and unparseable bodies."""
    return structures.where(size(_coded_components()) == 0).select("doc_id")


def lists(structures: DataFrame) -> DataFrame:
    """Return one row per document and code list, keeping the last of any duplicate lists.

    Lists and ``codes`` entries without an id are dropped.
    """
    unique_lists = deduplicate_by_id(
        F.filter("lists", lambda codelist: codelist["id"] != "")
    )
    return structures.select("doc_id", "dataflow", inline(unique_lists)).select(
        "doc_id",
        "dataflow",
        col("id").alias("codelist_id"),
        F.filter("codes", lambda code: code["id"] != "").alias("codes"),
    )


def labelled_codes(structures: DataFrame, lang: str = LABEL_LANGUAGE) -> DataFrame:
    """Return code entries that have a label in ``lang`` or a fallback, keeping duplicates."""

    def build_entry(code: Column) -> Column:
        label = get_localized_label(code["names"], lit(lang))
        return struct(code["id"].alias("code"), label.alias("label"))

    entries = (
        lists(structures)
        .select("*", inline(transform("codes", build_entry)))
        .drop("codes")
    )
    return entries.where(col("label").isNotNull())


def preferred_labels(
    structures: DataFrame, languages: Sequence[str] = DEFAULT_LANGUAGES
) -> DataFrame:
    """Return each code entry's label per language, flagging fallbacks and keeping null labels."""
    names, lang = col("names"), col("lang")
    entries = (
        lists(structures)
        .select("doc_id", "codelist_id", inline("codes"))
        .withColumn("lang", explode(lit(list(languages))))
        .withColumn("label", get_localized_label(names, lang))
    )
    return entries.select(
        "doc_id",
        "codelist_id",
        col("id").alias("code"),
        "lang",
        "label",
        (col("label").isNotNull() & ~has_name_in_language(names, lang)).alias(
            "is_fallback"
        ),
    )


def find_codelist_owners(structures: DataFrame) -> DataFrame:
    """Return the owner of each code list: the first document and component that reference it."""
    first_use = F.min(struct("doc_id", "component_id")).alias("first_use")
    owners = components(structures).groupBy("codelist_id").agg(first_use)
    return owners.select("codelist_id", "first_use.*")


def build_codelist_table(
    structures: DataFrame, lang: str = LABEL_LANGUAGE
) -> DataFrame:
    """Return the labelled codes of every referenced code list, taken from its owner document.

    Later documents never add or change codes, even if the owner's copy is empty or missing.
    """
    codes = labelled_codes(structures, lang)
    owner_codes = codes.join(
        find_codelist_owners(structures), ["doc_id", "codelist_id"]
    )
    return owner_codes.select("codelist_id", "component_id", "code", "label")


def find_label_conflicts(codes: DataFrame) -> DataFrame:
    """Find the :func:`labelled_codes` with more than one label, across or within documents."""
    code_key = ("codelist_id", "code")
    labels_in_document = sort_array(collect_set("label"))
    per_label = (
        codes.groupBy(*code_key, "doc_id")
        .agg(labels_in_document.alias("labels"))
        .select(*code_key, "doc_id", posexplode("labels").alias("index", "label"))
        .groupBy(*code_key, "label")
        .agg(
            count("*").alias("n_docs"),
            F.min("doc_id").alias("first_doc"),
            # Count each document only under its first label to avoid double counting per code.
            count_if(col("index") == 0).alias("n_docs_led"),
        )
    )
    per_code = per_label.groupBy(*code_key).agg(
        count("*").alias("n_labels"),
        F.sum("n_docs_led").alias("n_docs"),
        F.min(struct("first_doc", "label"))["label"].alias("first_label"),
        F.min(struct(-col("n_docs"), "label"))["label"].alias("commonest_label"),
    )
    return per_code.where(col("n_labels") > 1)


def _coded_components() -> Column:
    return F.filter(
        "components",
        lambda component: (component["id"] != "") & (component["codelist_id"] != ""),
    )
