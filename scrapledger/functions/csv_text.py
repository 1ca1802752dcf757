"""Parse a column of CSV text into records and fields without leaving the JVM.

Spark's CSV source applies one schema to a whole scan and repairs or fails on malformed input.
Landed files each have their own header and must be validated individually, so they are parsed as
strings.

The dialect uses comma delimiters and LF or CRLF line endings. Double-quoted fields may contain
commas, line breaks and doubled quotes. A backslash, a lone CR, a quote inside an unquoted field and
anything after a closing quote are literal text. No pattern backtracks, so matching takes linear
time and constant stack space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

# Matches a field's opening quote and its content, excluding the closing quote.
_QUOTED_FIELD_PREFIX = r'(?<![^,\n])"(?>[^"]+|"")*+'

# These patterns accept any input: an unterminated quote extends to the end of the text.
_RECORD = rf'(?>[^"\r\n]+|{_QUOTED_FIELD_PREFIX}"?|"|\r(?!\n))++'
_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"?)?+[^,]*'

_WELL_FORMED_CSV = rf'\A(?>[^"]+|{_QUOTED_FIELD_PREFIX}"|(?<=[^,\n])")*+\z'
_LINE = rf'(?>[^"\n]+|{_QUOTED_FIELD_PREFIX}"?|")*+\n'


def split_records(text: Column) -> Column:
    """Split CSV text into records, including the header and dropping empty lines and line ends."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record from :func:`split_records`, or '' if there is none."""
    return regexp_extract(text, _RECORD, 0)


def first_line(text: Column) -> Column:
    """Return the text up to and including the first unquoted line break, or '' if there is none."""
    return regexp_extract(text, rf"\A{_LINE}", 0)


def trailing_partial_line(text: Column) -> Column:
    """Return the text after the last unquoted line break, or the whole text if there is none."""
    remainder = regexp_replace(text, rf"\A(?>{_LINE})*+", "")
    return when(text.contains('"'), remainder).otherwise(
        substring_index(text, "\n", -1)
    )


def has_sound_quoting(text: Column) -> Column:
    """Return whether every quoted field has a closing quote."""
    return ~text.contains('"') | text.rlike(_WELL_FORMED_CSV)


def count_fields(record: Column) -> Column:
    """Count the fields in a record."""
    n_commas = octet_length(record) - octet_length(replace(record, lit(",")))
    return when(record.contains('"'), size(_split_raw_fields(record))).otherwise(
        n_commas + 1
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields. An empty field is returned as ''."""
    unquoted = transform(_split_raw_fields(record), _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def _split_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def _unquote(field: Column) -> Column:
    # Unescape doubled quotes. A lone quote closes the field, and the rest is kept verbatim.
    unescaped = regexp_replace(substr(field, lit(2)), '(?s)"("|.*)', "$1")
    return when(field.startswith('"'), unescaped).otherwise(field)
