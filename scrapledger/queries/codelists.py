"""Queries for the code lists in the XML structure documents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scrapledger.operators import codelists, hierarchy
from scrapledger.plans import bronze
from scrapledger.queries.layers import DEFAULT_LOAD_TIME
from scrapledger.sources.landing import read_structure_docs
from scrapledger.sources.structure_xml import parse_structures
from scrapledger.sources.warehouse import Warehouse


def codelist_load(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
    strict: bool = False,
) -> DataFrame:
    """Load all referenced code lists into a single Bronze table and return it."""
    warehouse = Warehouse.for_one_run(spark, "code-lists")
    bronze.load_code_lists(
        read_structure_docs(spark, data_dir), warehouse, loaded_at, strict
    )
    return warehouse.code_lists.read()


def dsd_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code list referenced by each dimension and attribute in each document."""
    return codelists.components(_load_structures(spark, data_dir, with_lists=False))


def dsd_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled codes from every code list in every document."""
    return codelists.labelled_codes(_load_structures(spark, data_dir))


def preferred_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's English, German and French labels, flagging language fallbacks."""
    return codelists.preferred_labels(_load_structures(spark, data_dir))


def codelist_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find label conflicts between documents, which are hidden by loading only the first copy."""
    return codelists.find_label_conflicts(dsd_codes(spark, data_dir))


def code_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's parent, root and depth, to avoid double counting across levels."""
    return hierarchy.code_hierarchy(_load_structures(spark, data_dir))


def _load_structures(
    spark: SparkSession, data_dir: str, with_lists: bool = True
) -> DataFrame:
    return parse_structures(read_structure_docs(spark, data_dir), with_lists)
