"""UTC date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    timestamp_add,
    translate,
    unix_seconds,
    when,
)


def utc_timestamp_literal(moment: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC."""
    return lit(moment if moment.tzinfo else moment.replace(tzinfo=UTC))


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(moment).cast("date")


def pull_stamp(moment: Column) -> Column:
    """Format a timestamp in UTC with second precision, e.g. '20250406t021500'."""
    return translate(_to_utc_ntz(moment).cast("string"), " -:", "t")


def parse_pull_stamp(stamp: Column) -> Column:
    """Parse a timestamp in the :func:`pull_stamp` format, returning null for any other string."""
    return _parse_utc(
        stamp, r"(\d{4})(\d\d)(\d\d)t(\d\d)(\d\d)(\d\d)", "$1-$2-$3 $4:$5:$6"
    )


def parse_update_stamp(stamp: Column) -> Column:
    """Parse the publisher's 'dd/MM/yy HH:mm:ss' as UTC in year 20yy, returning null if invalid."""
    return _parse_utc(stamp, r"(\d\d)/(\d\d)/(\d\d) (\d\d:\d\d:\d\d)", "20$3-$2-$1 $4")


def _to_utc_ntz(moment: Column) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(moment), epoch)


def _parse_utc(text: Column, pattern: str, iso_template: str) -> Column:
    # Spark's datetime parser raises on some near-valid input even in its try_ variant; try_cast
    # never does.
    iso_string = regexp_replace(text, pattern, f"{iso_template}Z")
    return when(text.rlike(rf"\A{pattern}\z"), iso_string).try_cast("timestamp_ltz")
