"""From Bronze text to Silver: typing, country reconciliation, labels and flags.

Every step is a projection or a lookup, so the observations are not shuffled as long as the
lookups, or the part of them that is used, are small enough to broadcast. The projections are SQL
text, which the DataFrame steps and the catalog's views share.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, when

from scrapledger.datasets import (
    EXPORTED_WASTE,
    FLAG,
    FLAG_CODES,
    OPERATION,
    UNIT,
    WASTE,
    Dataset,
)
from scrapledger.functions.text import (
    is_null_or_blank,
    is_year,
    is_year_sql,
    number_of,
    parse_number_sql,
    parse_year_sql,
)
from scrapledger.operators.joins import join_lookups

COUNTRY_COLUMNS = ("geo", "iso_code", "country_name", "is_member", "is_aggregate")

_HAS_AREA_AND_YEAR = f"geo IS NOT NULL AND {is_year_sql('time_period')}"
_IS_EXPORT = f"{WASTE.code} = '{EXPORTED_WASTE}'"


def has_area_and_year() -> Column:
    """Whether a Bronze row names an area and a year, without which it cannot enter Silver."""
    return expr(_HAS_AREA_AND_YEAR)


def cast_bronze_columns(
    bronze: DataFrame, dataset: Dataset, keep: Iterable[str] = ()
) -> DataFrame:
    """Rename and type all Bronze rows; a period or value that cannot be read becomes null.

    The columns named in ``keep`` pass through.
    """
    return bronze.selectExpr(*_typed_sql(dataset), *keep)


def typed_observations(
    bronze: DataFrame, dataset: Dataset, keep: Iterable[str] = ()
) -> DataFrame:
    """The :func:`typed_columns` of the rows that have an area and a year, whatever their value."""
    return cast_bronze_columns(bronze.where(has_area_and_year()), dataset, keep)


def rejected_observations(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """The Bronze rows that cannot be fully typed, each with the first reason that applies."""
    reason = (
        when(~is_year("time_period"), "bad_period")
        .when(col("geo").isNull(), "no_geo")
        .when(is_null_or_blank(col("obs_value")), "no_value")
        .otherwise("bad_value")
    )
    return bronze.where(~has_area_and_year() | number_of("obs_value").isNull()).select(
        reason.alias("reason"), *dataset.key, "obs_value", "obs_flag", "source_uri"
    )


def has_flag(meaning: str) -> Column:
    """Whether the whole flag is the code for ``meaning``; 'eu' and 'E' are not 'e'. Never null."""
    return expr(_has_flag_sql(meaning))


def mark_exports(rows: DataFrame) -> DataFrame:
    """Add ``is_export_lens``: whether the waste category is that of exported vehicles."""
    return rows.withColumn("is_export_lens", expr(_IS_EXPORT))


def code_reference(code_lists: DataFrame) -> DataFrame:
    """The distinct (codelist_id, code, label); a code with two labels keeps both."""
    return code_lists.select("codelist_id", "code", "label").distinct()


def find_ambiguous_codes(codes: DataFrame) -> DataFrame:
    """The codes of a :func:`code_reference` that have several labels and so multiply rows."""
    labels = codes.groupBy("codelist_id", "code").agg(count("*").alias("n_labels"))
    return labels.where(col("n_labels") > 1)


def build_label_lookups(codes: DataFrame, dataset: Dataset) -> dict[str, DataFrame]:
    """For each coded column of a dataset, its own list's part of a :func:`code_reference`."""
    return {
        coded.code: codes.where(col("codelist_id") == coded.codelist_id).select(
            col("code").alias(coded.code), col("label").alias(coded.label)
        )
        for coded in dataset.coded
    }


def silver_columns(dataset: Dataset) -> list[str]:
    """The columns of a dataset's Silver table, in order."""
    waste = [WASTE.code, WASTE.label, "is_export_lens"] if dataset.has_waste else []
    return [
        *COUNTRY_COLUMNS,
        "year",
        OPERATION.code,
        OPERATION.label,
        *waste,
        UNIT.code,
        UNIT.label,
        dataset.value_column,
        *[f"is_{meaning}" for meaning in dataset.flags],
        FLAG.code,
        FLAG.label,
    ]


def silver_table(
    bronze: DataFrame,
    dataset: Dataset,
    countries: DataFrame,
    codes: DataFrame,
    keep: Sequence[str] = (),
    measured: bool = True,
) -> DataFrame:
    """A dataset's typed and labelled observations, followed by the columns in ``keep``.

    An unlisted area or code stays, with nulls. A code with several labels gives one row for each.
    Lookups are ``measured`` to choose their joins; that is wasted on a reader that uses no label.
    """
    lookups = {
        "geo": countries.select(*COUNTRY_COLUMNS),
        **build_label_lookups(codes, dataset),
    }
    rows = typed_observations(bronze, dataset, keep)
    if measured:
        rows = join_lookups(rows, lookups)
    else:
        for key, lookup in lookups.items():
            rows = rows.join(lookup, key, "left")
    return rows.selectExpr(*_decoded_sql(dataset), *keep)


def code_reference_sql(code_lists: str) -> str:
    """:func:`code_reference` as the text of a view over a named table."""
    return f"SELECT DISTINCT codelist_id, code, label FROM {code_lists}"


def silver_table_sql(bronze: str, dataset: Dataset, countries: str, codes: str) -> str:
    """:func:`silver_table` as the text of a view over named tables.

    It holds no join hint, so each query broadcasts only the lookups that are small at that time.
    """
    labels = [
        f"LEFT JOIN (SELECT code AS {coded.code}, label AS {coded.label} FROM codes "
        f"WHERE codelist_id = '{coded.codelist_id}') USING ({coded.code})"
        for coded in dataset.coded
    ]
    return f"""
        WITH codes AS (SELECT * FROM {codes})
        SELECT {", ".join(_decoded_sql(dataset))}
        FROM (SELECT {", ".join(_typed_sql(dataset))} FROM {bronze} WHERE {_HAS_AREA_AND_YEAR})
        LEFT JOIN (SELECT {", ".join(COUNTRY_COLUMNS)} FROM {countries}) USING (geo)
        {" ".join(labels)}"""


def _typed_sql(dataset: Dataset) -> list[str]:
    codes = [f"{coded.source} AS {coded.code}" for coded in dataset.coded]
    year = parse_year_sql("time_period")
    value = parse_number_sql("obs_value")
    return ["geo", f"{year} AS year", *codes, f"{value} AS obs_value"]


def _decoded_sql(dataset: Dataset) -> list[str]:
    """The :func:`silver_columns` of typed and labelled rows, with flags and exports marked."""
    derived = {f"is_{meaning}": _has_flag_sql(meaning) for meaning in dataset.flags}
    derived |= {"is_export_lens": _IS_EXPORT, dataset.value_column: "obs_value"}
    return [f"{derived.get(name, name)} AS {name}" for name in silver_columns(dataset)]


def _has_flag_sql(meaning: str) -> str:
    return f"{FLAG.code} <=> '{FLAG_CODES[meaning]}'"
