"""Numeric column expressions shared by the checks and analyses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when, xxhash64


def round_for_comparison(value: Column) -> Column:
    """Round to six decimals so that floating-point error does not affect comparisons."""
    return F.round(value, 6)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(denominator > 0, try_divide(numerator, denominator))


def null_safe_hash(columns: Iterable[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of several columns, treating null as a distinct value.

    Spark's hash skips nulls, which would make (null, 'A') and ('A', null) collide.
    """
    hash_inputs = [expr for name in columns for expr in (col(name).isNull(), col(name))]
    return xxhash64(lit(seed).cast("bigint"), *hash_inputs)
