"""Distributed prefix sums over a whole table, avoiding a single-partition window."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    shiftright,
    struct,
    when,
)

from scrapledger.llm.frames import (
    long_array_literal,
    unique_column_name,
    get_shuffle_partitions,
)


def count_below(
    boundaries: Sequence[int], value: Column, or_equal: bool = False
) -> Column:
    """Count the ascending ``boundaries`` that are below ``value``, using binary search."""
    is_below = operator.le if or_equal else operator.lt
    boundary_array = long_array_literal(boundaries)
    steps = [2**bit for bit in reversed(range((len(boundaries) + 1).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        boundary = get(boundary_array, count + step - 1)
        return when(is_below(boundary, value), count + step).otherwise(count)

    return aggregate(lit(steps), lit(0), advance)


class KeyRanges:
    """Range partitioner that splits rows about evenly, ordered by an integer key and a hash.

    Unlike ``repartitionByRange``, this reads only the key to compute boundaries and assigns a row
    to the same range in every job, so totals from one scan can be reused in the next. A skewed key
    spans several boundaries, and its rows are spread over those ranges by the 64-bit ``tie_hash``.
    """

    def __init__(
        self, df: DataFrame, key: Column, tie_hash: Column, n_ranges: int | None = None
    ):
        self.size = n_ranges or get_shuffle_partitions(df)
        self.order = (key, tie_hash)
        self._key = coalesce(key.cast("bigint"), lit(-(2**63)))
        probabilities = [i / self.size for i in range(self.size)]
        keys_df = df.select(self._key.alias("key"))
        quantiles = keys_df.approxQuantile(
            "key", probabilities, min(0.001, 0.1 / self.size)
        )
        self._cuts = [min(int(quantile), 2**63 - 1) for quantile in quantiles[1:]]

    def number(self) -> Column:
        """Return each row's zero-based range id; null keys sort first."""
        first_range, last_range = (
            count_below(self._cuts, self._key, or_equal) for or_equal in (False, True)
        )
        hash_fraction = shiftright(self.order[1], 32) / 2**32 + 0.5
        return first_range + ((last_range - first_range + 1) * hash_fraction).cast(
            "int"
        )


class PrefixSums:
    """Exclusive prefix sums of the given values, in :class:`KeyRanges` order.

    The constructor sums each range and collects only those totals, one row per task, to the driver.
    """

    def __init__(self, df: DataFrame, ranges: KeyRanges, values: Mapping[str, Column]):
        self._ranges, self._values = ranges, dict(values)
        sums = struct(*(F.sum(value).alias(name) for name, value in values.items()))
        totals_by_range = dict(
            df.groupBy(ranges.number().alias("range")).agg(sums).collect()
        )
        ordered_totals = [
            totals_by_range.get(range_id) for range_id in range(ranges.size)
        ]
        self._bases = {
            name: list(
                accumulate(
                    (row[name] if row else 0 for row in ordered_totals), initial=0
                )
            )
            for name in values
        }

    def total(self, name: str) -> int:
        """Return the sum of the named value over all rows."""
        return self._bases[name][-1]

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add each prefix sum as a column to the constructor's rows, returning them sorted."""
        range_col = unique_column_name(df, "range")
        running_window = (
            Window.partitionBy(range_col)
            .orderBy(*self._ranges.order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        prefix_sums = {
            name: get(long_array_literal(self._bases[name]), range_col)
            + F.sum(value).over(running_window)
            - value
            for name, value in self._values.items()
        }
        ranged_df = df.withColumn(range_col, self._ranges.number())
        return (
            ranged_df.repartitionById(self._ranges.size, range_col)
            .withColumns(prefix_sums)
            .drop(range_col)
        )
