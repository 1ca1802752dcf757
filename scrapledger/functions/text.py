"""Parse years and numbers from source strings, and format rates for display.

The year and number parsers are SQL expression strings because the catalog views also use them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    translate,
    trim,
)

# Spark's cast also accepts '1d', '0x1p3' and 'NaN', so validate the format first.
_NUMBER = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"

# A year has four digits, which bounds the size of every per-year list, window and collected result.
MAX_YEAR = 9999


def is_year_sql(period: str) -> str:
    """Return SQL that checks whether the named column is exactly four ASCII digits; never null."""
    # Padded with a digit on each side, only digits cast to INT. This is far cheaper than a regex.
    padded_cast = f"try_cast(concat('1', {period}, '1') AS INT)"
    return f"(octet_length({period}) = 4 AND {padded_cast} IS NOT NULL)"


def parse_year_sql(period: str) -> str:
    """Return SQL that parses a four-digit period as a year, yielding null otherwise."""
    return f"try_cast(CASE WHEN {is_year_sql(period)} THEN {period} END AS BIGINT)"


def parse_number_sql(text: str) -> str:
    """Return SQL that parses a finite decimal as a double, yielding null otherwise.

    A sign, an exponent and surrounding spaces are allowed.
    """
    value = f"try_cast(CASE WHEN {text} RLIKE r'{_NUMBER}' THEN {text} END AS DOUBLE)"
    return f"CASE WHEN abs({value}) < double('inf') THEN {value} END"


def is_year(period: str) -> Column:
    """Return :func:`is_year_sql` as a Column."""
    return expr(is_year_sql(period))


def year_of(period: str) -> Column:
    """Return :func:`parse_year_sql` as a Column."""
    return expr(parse_year_sql(period))


def number_of(text: str) -> Column:
    """Return :func:`parse_number_sql` as a Column."""
    return expr(parse_number_sql(text))


def is_null_or_blank(text: Column) -> Column:
    """Return whether a string is null, empty or only spaces. The result is never null."""
    return text.isNull() | (trim(text) == "")


def is_whitespace(text: Column) -> Column:
    """Return whether a string is empty or only ASCII whitespace, or null for null input."""
    # All whitespace sorts before '!', so most strings short-circuit without being decoded.
    return (text < "!") & text.rlike(r"\A\s*+\z")


def normalize_code(code: Column) -> Column:
    """Trim surrounding spaces from a code and uppercase its ASCII letters only."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return translate(trim(code), letters, letters.upper())


def percent_text(rate: Column) -> Column:
    """Format a rate with one decimal (half-even rounding) and a percent sign, or 'n/a' if null."""
    formatted = call_function("format_number", rate, lit("0.0"))
    return coalesce(concat(formatted, lit("%")), lit("n/a"))
