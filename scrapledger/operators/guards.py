"""Data quality checks for empty inputs that would silently produce an empty table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from scrapledger.operators import codelists, landed
from scrapledger.operators.joins import find_unmatched_keys

ERROR = "error"
WARNING = "warning"
SEVERITIES = {
    "blank_payload": ERROR,
    "empty_codelist": WARNING,
    "no_code_rows": ERROR,
    "no_components": ERROR,
}

# Columns that can identify the subject of a finding, with their types.
_SUBJECT_COLUMN_TYPES = {
    "file_id": "bigint",
    "doc_id": "bigint",
    "codelist_id": "string",
}


def find_blank_payloads(files: DataFrame) -> DataFrame:
    """Return an error finding for each landed file that was delivered with a blank payload."""
    blank_files = files.where(landed.delivery_error() == landed.BLANK).select("file_id")
    return _build_findings(blank_files, "blank_payload")


def structure_findings(structures: DataFrame, codelist_table: DataFrame) -> DataFrame:
    """Check parsed documents and the ``codelist_table`` built from them for missing data.

    A document without components or an empty table is an error. A code list that is referenced
    but empty is a warning.
    """
    stub_documents = codelists.documents_without_components(structures)
    empty_lists = find_unmatched_keys(
        codelists.find_codelist_owners(structures), codelist_table, ["codelist_id"]
    )
    zero_row_count = codelist_table.groupBy().count().where(col("count") == 0)
    return (
        _build_findings(stub_documents, "no_components")
        .unionByName(_build_findings(empty_lists, "empty_codelist"))
        .unionByName(_build_findings(zero_row_count, "no_code_rows"))
    )


def _build_findings(subjects: DataFrame, check_name: str) -> DataFrame:
    subject_columns = [
        (col(name) if name in subjects.columns else lit(None).cast(dtype)).alias(name)
        for name, dtype in _SUBJECT_COLUMN_TYPES.items()
    ]
    severity = lit(SEVERITIES[check_name]).alias("severity")
    return subjects.select(
        lit(check_name).alias("check_name"), *subject_columns, severity
    )
