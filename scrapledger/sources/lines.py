"""Concatenate the lines of large text files into blocks within the tasks that read them.

A line's position in its file is known only from the read order within its split. Recovering that
in SQL would require shuffling and sorting every line. An Arrow batch already stores its lines
contiguously and in order, so a block is just a slice of its data buffer.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    substr,
    when,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def join_lines(lines: DataFrame, block_bytes: int) -> DataFrame:
    """Combine ``(file, split_start, line)`` rows into ``(file, block_no, body, n_read)`` blocks.

    The input must keep the scan's order and partitioning. A block holds the lines that start within
    one byte range, each prefixed with a newline except for the file's first line. ``block_no``
    orders blocks within a file, and ``n_read`` counts the bytes of their lines plus one per line.
    Invalid UTF-8 is replaced with U+FFFD.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, block_no), chunks in groupby(
            _pieces(batches, block_bytes), itemgetter(0)
        ):
            text = b"".join(chunk for _, chunk in chunks)
            yield pa.RecordBatch.from_pylist(
                [{"file": file, "block_no": block_no, "text": text}]
            )

    prefixed_line = concat(lit(b"\n"), col("line").cast("binary"))
    blocks = lines.select(
        "file", "split_start", prefixed_line.alias("text")
    ).mapInArrow(build_blocks, "file string, block_no bigint, text binary")
    body = substr("text", when(col("block_no") == 0, 2).otherwise(1)).cast("string")
    return blocks.select(
        "file",
        "block_no",
        make_valid_utf8(body).alias("body"),
        length("text").alias("n_read"),
    )


def _pieces(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[tuple[str, int], pa.Buffer]]:
    """Slice each batch at block boundaries, yielding ``((file, block_no), buffer)`` pairs."""
    current_split, bytes_read = None, 0
    for batch in batches:
        file_indices = batch["file"].dictionary_encode().indices
        split_starts = batch["split_start"]
        for run_start, run_end in _find_run_ranges(
            file_indices.to_numpy(), split_starts.to_numpy()
        ):
            file = batch["file"][run_start].as_py()
            split_start = split_starts[run_start].as_py()
            if (file, split_start) != current_split:
                current_split, bytes_read = (file, split_start), 0
            lines = batch["text"][run_start:run_end].cast(pa.large_binary())
            _, offsets_buffer, data = lines.buffers()
            offsets = np.frombuffer(offsets_buffer, np.int64)[lines.offset :][
                : len(lines) + 1
            ]
            # A split has more bytes than blocks, so block numbers preserve file order across splits.
            block_numbers = split_start + (
                bytes_read + offsets[:-1] - offsets[0]
            ) // max(2, block_bytes)
            for start, end in _find_run_ranges(block_numbers):
                yield (file, int(block_numbers[start])), data[
                    int(offsets[start]) : int(offsets[end])
                ]
            bytes_read += int(offsets[-1] - offsets[0])


def _find_run_ranges(*columns: np.ndarray) -> Iterable[tuple[int, int]]:
    """Return the index range of each run of equal rows. Column values must be non-negative."""
    run_starts = np.flatnonzero(np.diff(columns, prepend=-1).any(axis=0))
    return pairwise([*run_starts.tolist(), len(columns[0])])
