"""Split and filter a table's rows by arrival time and source file."""

from __future__ import annotations

from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from scrapledger.operators.joins import lookup_join

# Metadata columns that identify a file and distinguish it from earlier versions at the same path.
SOURCE_FILE_COLUMNS = ("file_path", "file_size", "file_modification_time")


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, n_batches: int
) -> dict[int, DataFrame]:
    """Split rows into batches covering equal arrival-time intervals, oldest first.

    Each batch is keyed by the end of its interval, in microseconds since the epoch.
    """
    arrival = col(arrival_col)
    min_ts, max_ts = df.agg(
        unix_micros(F.min(arrival)), unix_micros(F.max(arrival))
    ).first()
    if min_ts is None:
        return {}
    batch_ends = sorted(
        {min_ts + (max_ts - min_ts) * i // n_batches for i in range(1, n_batches + 1)}
    )
    return {
        end: df.where(
            (arrival > _timestamp_literal(start)) & (arrival <= _timestamp_literal(end))
        )
        for start, end in pairwise([min_ts - 1, *batch_ends])
    }


def with_source_file(df: DataFrame) -> DataFrame | None:
    """Add ``SOURCE_FILE_COLUMNS``, or return None if ``df`` is not read directly from files."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return None
    return df.withColumns({name: metadata[name] for name in SOURCE_FILE_COLUMNS})


def filter_by_source_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Filter the output of :func:`with_source_file` to the rows that came from ``files``.

    Older files are pruned by modification time without being opened.
    """
    modified_at = col("file_modification_time")
    recent_df = df.where(
        modified_at
        >= _timestamp_literal(files.agg(unix_micros(F.min(modified_at))).first()[0])
    )
    return lookup_join(recent_df, files, SOURCE_FILE_COLUMNS, "left_semi").drop(
        *SOURCE_FILE_COLUMNS
    )


def _timestamp_literal(microseconds: int) -> Column:
    return timestamp_micros(lit(microseconds))
