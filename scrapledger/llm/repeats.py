"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

A single suffix array over the whole corpus would be too large, so suffixes are first partitioned
to co-locate matches. A *window* is a substring of the minimum match length, and its *anchor* is
its minimizer, the smallest hash among the shorter substrings it contains. Equal windows have equal
anchors. A *segment* is a contiguous range of text whose windows share an anchor.

1. List the segments without their text. If an anchor occurs only once, its segment has no
   duplicates.
2. Extract the remaining segments and shuffle them by anchor. Anchors that are adjacent in a
   document go to the same task, where the overlapping segments of each copy are merged again.
3. Build a suffix array for each block of complete anchor groups. Windows are duplicates if their
   suffixes are adjacent in the array and share a prefix of the minimum length. Matches never rely
   on hashes alone.

An anchor with too many segments for one task is a hot key (``is_crowded``), and its segments are
salted. Each salt bucket emits one representative of each distinct window. Only those are
reprocessed, with longer anchors that eventually span a full window, so skew handling never misses
a match.

Shorter duplicates can be reported from the same suffix arrays. In that case, segments are
partitioned by the shorter window and extended to cover the longer one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from scrapledger.llm.anchors import find_segments
from scrapledger.llm.arrays import (
    SLICE_BYTES,
    binary_array,
    sizes_to_offsets,
    changes,
    chunk_by_size,
    extract_byte_ranges,
    flatten_bytes,
    to_numpy_columns,
    concat_ranges,
)
from scrapledger.llm.frames import (
    left_join_lookup,
    deduplicate_documents,
    map_batches,
    map_groups,
    to_utf8_bytes,
    with_derived_text_columns,
)
from scrapledger.llm.suffix_array import build_lcp_array, build_suffix_array
from scrapledger.session import stored

# Approximate number of segment bytes sorted at a time, chosen so a block fits in the CPU cache.
_BLOCK_BYTES = 512 * 1024
# Nearby anchors go to the same task if their positions differ only in the low _NEIGHBOURHOOD_BITS
# bits and each has at most _SMALL_GROUP_SIZE segments.
_NEIGHBOURHOOD_BITS = 15
_SMALL_GROUP_SIZE = 64

_DOCUMENT_KEY = ("id", "digest")
_RUN_KEY = (*_DOCUMENT_KEY, "run_start")
_SEGMENTS_SCHEMA = "id bigint, digest bigint, run_start int, start int, size int, anchor bigint, recurs boolean"
_GROUP_KEY = ("leader", "anchor", "salt")
_EXTRACTED_SEGMENTS_SCHEMA = (
    "id bigint, digest bigint, bytes binary, n_starts int, "
    "start int, leader bigint, anchor bigint, salt int, is_small boolean, is_crowded boolean"
)
_MATCHES_SCHEMA = (
    "id bigint, digest bigint, window int, start int, end int, bytes binary"
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    max_group_size: int = 1024,
    report_length: int | None = None,
) -> DataFrame:
    """Add ``removed_spans`` (duplicate byte ranges of ``text``) and ``kept_bytes`` (the remainder).

    A byte is removed if it is part of a substring of ``min_length`` UTF-8 bytes that also occurs
    at another position, in the same or another document. All occurrences are removed, including
    overlapping ones, and matches never cross document boundaries. Spans are maximal, sorted,
    half-open ``[start, end)`` ranges. They may split a multi-byte character, so ``kept_bytes`` is
    binary.

    Setting ``report_length`` adds ``repeated_spans``, the spans that would be removed at that
    length, so that shorter duplicates left in the text can be reviewed.

    Long texts are searched in segments like any other and only need to fit in a row. Null, empty
    and short texts are unchanged. Rows with the same ``doc_id`` and text count as one document,
    and each receives its result; a null ID is treated like any other ID. ``max_group_size`` limits
    the number of segments per anchor in a task and does not affect the result.
    """
    length_by_column = {"removed_spans": min_length}
    schema = f"removed_spans {_SPANS_TYPE}, kept_bytes binary"
    if report_length is not None:
        length_by_column["repeated_spans"], schema = (
            report_length,
            f"{schema}, repeated_spans {_SPANS_TYPE}",
        )
    if min(*length_by_column.values(), max_group_size) < 2:
        raise ValueError("both lengths and max_group must be at least 2")
    distinct_docs, digest = deduplicate_documents(docs)
    join_keys = {"id": coalesce(col("doc_id").cast("bigint"), lit(0)), "digest": digest}
    runs = distinct_docs.select(
        *(expr.alias(name) for name, expr in join_keys.items()),
        lit(0).alias("run_start"),
        to_utf8_bytes("text").alias("bytes"),
    ).where(F.length("bytes") >= min(length_by_column.values()))

    spans_by_doc = _find_repeated_spans(
        runs, sorted(set(length_by_column.values())), max_group_size
    ).groupBy(*_DOCUMENT_KEY)
    span_aggs = [
        collect_list(when(col("window") == length, struct("start", "end"))).alias(name)
        for name, length in length_by_column.items()
    ]
    joined_df = left_join_lookup(docs, spans_by_doc.agg(*span_aggs), join_keys)
    input_cols = [to_utf8_bytes("text"), *map(col, length_by_column)]
    return with_derived_text_columns(
        joined_df, schema, lambda: _remove_spans, *input_cols
    )


def _find_repeated_spans(
    runs: DataFrame, windows: Sequence[int], max_group_size: int, depth: int = 0
) -> DataFrame:
    """Return unmerged spans covering the duplicates in ``runs`` for each window length.

    ``windows`` must be in ascending order.
    """
    window = windows[0]
    anchor_length = [(window + 1) // 3, window - window // 25, window][min(depth, 2)]
    candidate_runs = _find_shared_segments(runs, window, anchor_length, max_group_size)
    segments = map_batches(
        candidate_runs,
        partial(_extract_segments, windows=windows),
        _EXTRACTED_SEGMENTS_SCHEMA,
    )
    neighbourhood = shiftright("leader", _NEIGHBOURHOOD_BITS)
    partition_key = when(col("is_small"), neighbourhood).otherwise(col("leader"))
    search = partial(_search_blocks, windows=windows)
    matches = stored(
        map_groups(
            segments, _GROUP_KEY, search, _MATCHES_SCHEMA, route=[partition_key, "salt"]
        ),
        "repeats",
    )

    spans = matches.where(col("bytes").isNull()).drop("bytes")
    for window in windows:
        representatives = matches.where(
            col("bytes").isNotNull() & (col("window") == window)
        )
        runs = representatives.select(
            *_DOCUMENT_KEY, col("start").alias("run_start"), "bytes"
        )
        if not runs.isEmpty():
            spans = spans.unionByName(
                _find_repeated_spans(runs, [window], max_group_size, depth + 1)
            )
    return spans


def _find_shared_segments(
    runs: DataFrame, window: int, anchor_length: int, max_group_size: int
) -> DataFrame:
    """Return the runs that contain an anchor occurring more than once.

    The added ``requests`` column lists the segments to extract, each with its group key.
    """
    list_segments = partial(_list_segments, window=window, anchor_length=anchor_length)
    segments = stored(map_batches(runs, list_segments, _SEGMENTS_SCHEMA), "segments")

    # A group's leader is its lowest segment position. Positions follow text order within a region.
    region_hash = xxhash64(*_DOCUMENT_KEY, shiftright("start", _NEIGHBOURHOOD_BITS))
    position = (
        shiftleft(region_hash, _NEIGHBOURHOOD_BITS)
        + col("start") % 2**_NEIGHBOURHOOD_BITS
    )
    groups = segments.groupBy("anchor").agg(
        count("*").alias("n"),
        F.max("recurs").alias("recurs"),
        F.min(position).alias("leader"),
    )
    shared_anchors = stored(
        groups.where((col("n") > 1) | col("recurs")).drop("recurs"), "anchors"
    )

    n_salts = ceil(col("n") / max_group_size)
    salt = pmod(xxhash64(*_DOCUMENT_KEY, floor(col("start") / max_group_size)), n_salts)
    request = struct(
        "size",
        "start",
        "leader",
        "anchor",
        salt.cast("int").alias("salt"),
        (col("n") <= _SMALL_GROUP_SIZE).alias("is_small"),
        (n_salts > 1).alias("is_crowded"),
    )
    segments_by_run = segments.join(shared_anchors, "anchor").groupBy(*_RUN_KEY)
    requests = segments_by_run.agg(collect_set(request).alias("requests")).hint("merge")
    return runs.join(requests, list(_RUN_KEY))


def _list_segments(
    runs: pa.RecordBatch, window: int, anchor_length: int
) -> Iterator[list]:
    ids, digests, run_starts = to_numpy_columns(runs, *_RUN_KEY)
    for run_idx, start, *rest in find_segments(runs["bytes"], window, anchor_length):
        yield [
            ids[run_idx],
            digests[run_idx],
            run_starts[run_idx],
            run_starts[run_idx] + start,
            *rest,
        ]


def _extract_segments(runs: pa.RecordBatch, windows: Sequence[int]) -> Iterator[list]:
    data, offsets = flatten_bytes(runs["bytes"])
    run_idx = runs["requests"].value_parent_indices().to_numpy()
    ids, digests, run_starts = (
        column[run_idx] for column in to_numpy_columns(runs, *_RUN_KEY)
    )
    sizes, *fields = runs["requests"].flatten().flatten()
    sizes = sizes.to_numpy()
    starts = offsets[run_idx] + fields[0].to_numpy() - run_starts
    fields = [sizes - windows[0] + 1, *fields]
    sizes = np.minimum(sizes + windows[-1] - windows[0], offsets[run_idx + 1] - starts)
    for first, end in chunk_by_size(sizes, SLICE_BYTES):
        texts = extract_byte_ranges(data, starts[first:end], sizes[first:end])
        yield [
            ids[first:end],
            digests[first:end],
            texts,
            *(field[first:end] for field in fields),
        ]


def _search_blocks(
    segments: pa.RecordBatch, groups: list[tuple[int, int]], windows: Sequence[int]
) -> Iterator[list]:
    group_sizes = np.diff(flatten_bytes(segments["bytes"])[1][np.array(groups)]).ravel()
    for first, end in chunk_by_size(group_sizes, _BLOCK_BYTES):
        yield from _search_block(
            segments[groups[first][0] : groups[end - 1][1]], windows
        )


def _search_block(segments: pa.RecordBatch, windows: Sequence[int]) -> Iterator[list]:
    """Yield a block's duplicate spans (without text), then the spans to reprocess (with text)."""
    segments = segments.take(
        np.lexsort(to_numpy_columns(segments, "start", "digest", "id"))
    )
    ids, digests, starts, is_skewed = to_numpy_columns(
        segments, *_DOCUMENT_KEY, "start", "is_crowded"
    )

    # Merge overlaps: each segment adds only the bytes past the previous segment in its document.
    raw_data, offsets = flatten_bytes(segments["bytes"])
    sizes = np.diff(offsets)
    non_overlapping_sizes = np.minimum(np.diff(starts + sizes, prepend=0), sizes)
    added_sizes = np.where(changes(ids, digests), sizes, non_overlapping_sizes)
    data = raw_data[concat_ranges(offsets[1:] - added_sizes, added_sizes)]
    merged_offsets = np.cumsum(added_sizes) - sizes
    suffix_array = build_suffix_array(data)
    lcp = build_lcp_array(data, suffix_array)

    for window in windows:
        # The suffix array covers every position, so skip suffixes that don't start a valid window.
        n_windows = np.clip(sizes - window + 1, 0, segments["n_starts"].to_numpy())
        segment_at = np.full(len(data), -1, np.int32)
        segment_at[concat_ranges(merged_offsets, n_windows)] = np.repeat(
            np.arange(len(sizes)), n_windows
        )
        window_ranks = np.flatnonzero(segment_at[suffix_array] >= 0)
        suffixes = suffix_array[window_ranks]
        is_first = changes(np.cumsum(lcp < window)[window_ranks])
        duplicates = suffixes[~(is_first & np.roll(is_first, -1))]
        representatives = suffixes[is_first & is_skewed[segment_at[suffixes]]]

        for positions, include_text in (
            (np.sort(duplicates), False),
            (np.sort(representatives), True),
        ):
            boundaries = np.flatnonzero(changes(positions - np.arange(len(positions))))
            span_offsets = positions[boundaries]
            span_sizes = np.diff(boundaries, append=len(positions)) + window - 1
            segment_idx = segment_at[span_offsets]
            window_lengths = np.full(len(span_offsets), window)
            span_starts = (
                span_offsets - merged_offsets[segment_idx] + starts[segment_idx]
            )
            texts = (
                extract_byte_ranges(data, span_offsets, span_sizes)
                if include_text
                else pa.nulls(len(span_offsets))
            )
            if len(span_offsets):
                yield [
                    ids[segment_idx],
                    digests[segment_idx],
                    window_lengths,
                    span_starts,
                    span_starts + span_sizes,
                    texts,
                ]


def _remove_spans(
    texts: pa.Array, removed: pa.ListArray, *reported: pa.ListArray
) -> list[pa.Array]:
    """Merge the spans in each span column and delete the ``removed`` spans from the texts."""
    data, offsets = flatten_bytes(texts)
    merged_removed, starts, ends = _merge_spans(removed, offsets)
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    kept_bytes = flatten_bytes(
        binary_array(data, boundaries).take(np.arange(0, len(boundaries), 2))
    )[0]
    kept_offsets = (
        offsets - sizes_to_offsets(ends - starts)[merged_removed.offsets.to_numpy()]
    )
    merged_reported = [_merge_spans(spans, offsets)[0] for spans in reported]
    return [merged_removed, binary_array(kept_bytes, kept_offsets), *merged_reported]


def _merge_spans(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text.

    Return the merged spans per text, and their start and end offsets in the flattened byte buffer.
    """
    text_idx = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        offsets[text_idx] + field.to_numpy() for field in spans.flatten().flatten()
    )
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    is_new_span = changes(text_idx) | (starts > np.roll(ends, 1))
    text_idx, starts, ends = (
        text_idx[is_new_span],
        starts[is_new_span],
        ends[np.roll(is_new_span, -1)],
    )

    relative_bounds = [
        (bound - offsets[text_idx]).astype(np.int32) for bound in (starts, ends)
    ]
    list_offsets = np.searchsorted(text_idx, np.arange(len(offsets))).astype(np.int32)
    merged = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    return pa.ListArray.from_arrays(list_offsets, merged), starts, ends
