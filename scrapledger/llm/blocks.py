"""Pairwise row comparison within skewed groups that may be too large for one task.

Each group is hash-partitioned into blocks. A tile is a pair of blocks, or a block paired with
itself, and fits in one task. Its key is the group key plus ``low`` and ``high``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, greatest, least

from scrapledger.session import stored


def find_oversized_groups(
    df: DataFrame, key_cols: Sequence[str], weight: Column, block_weight: int
) -> DataFrame:
    """Return the groups that need more than one block, each with its ``n_blocks``."""
    block_counts_df = df.groupBy(*key_cols).agg(
        ceil(F.sum(weight) / block_weight).alias("n_blocks")
    )
    return stored(block_counts_df.where(col("n_blocks") > 1), "oversized")


def with_block_counts(df: DataFrame, oversized_df: DataFrame) -> DataFrame:
    """Add the ``n_blocks`` of each row's group, defaulting to 1."""
    join_keys = oversized_df.drop("n_blocks").columns
    return df.join(oversized_df, join_keys, "left").fillna({"n_blocks": 1})


def explode_to_tiles(df: DataFrame, partner_blocks: Column) -> DataFrame:
    """Explode to one row per tile, pairing each row's ``block`` with each of ``partner_blocks``."""
    tile_cols = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return (
        df.withColumn("partner", explode(partner_blocks))
        .withColumns(tile_cols)
        .drop("partner")
    )
