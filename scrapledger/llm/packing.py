"""Pack documents into training sequences with little padding and no unnecessary splits."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from scrapledger.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from scrapledger.llm.frames import (
    unique_column_name,
    to_utf8_bytes,
    with_derived_text_columns,
)
from scrapledger.llm.packing_plan import Configuration, plan_sequences
from scrapledger.llm.prefix_sums import KeyRanges, PrefixSums
from scrapledger.llm.vocabulary import Encoder, broadcast_vocabulary
from scrapledger.session import stored

MAX_PLAN_BYTES = 256 * 1024 * 1024

_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
)


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split it if it exceeds ``capacity``.

    Returns ``doc_id``, a zero-based ``piece`` index, the ``start`` offset in the document,
    ``length``, and ``ids`` as little-endian unsigned 32-bit integers. A document's first piece
    holds the remainder, and all later pieces are full. A null or empty text yields one piece
    containing only ``end_id``. Rows are chunked independently, even if their id is null or duplicated.
    """
    vocabulary_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def make_chunker():
        encode = Encoder(vocabulary_broadcast.value, end_id)
        return lambda texts: [_pieces(*encode(texts), capacity)]

    chunked_df = with_derived_text_columns(
        docs.select("doc_id", "text"),
        _PIECES_SCHEMA,
        make_chunker,
        to_utf8_bytes("text"),
    )
    return chunked_df.select("doc_id", inline("pieces"))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0, following the plan from
    :mod:`packing_plan`. Only the length histogram is collected to the driver; each piece looks up
    its slot in the plan by rank. Pieces of equal length are ranked by a hash of ``doc_id`` and
    ``piece``, and duplicate rows each get their own slot. Raises ``ValueError`` if a length is null
    or not between 1 and ``capacity``.
    """
    pieces = stored(pieces, "pieces")
    length = col("length").cast("bigint")
    length_or_zero = when(length.between(1, capacity), length).otherwise(0)
    plan = plan_sequences(
        dict(pieces.groupBy(length_or_zero).count().collect()), capacity
    )
    runs = _build_slot_runs(plan)
    if runs.nbytes > MAX_PLAN_BYTES:
        raise ValueError(
            f"the plan for sequences of {capacity} tokens is too large to broadcast"
        )
    runs_broadcast = pieces.sparkSession.sparkContext.broadcast(runs)

    @arrow_udf("sequence_id bigint, offset bigint")
    def lookup_slot(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ranks in batches:
            yield _places(runs_broadcast.value, ranks.to_numpy())

    rank_col, slot_col = (
        unique_column_name(pieces, name) for name in ("rank", "place")
    )
    length_ranges = KeyRanges(pieces, length, xxhash64("doc_id", "piece"))
    ranked_df = PrefixSums(pieces, length_ranges, {rank_col: lit(1)}).add_to(pieces)
    slot_fields = {name: col(slot_col)[name] for name in ("sequence_id", "offset")}
    return (
        ranked_df.withColumn(slot_col, lookup_slot(rank_col))
        .withColumns(slot_fields)
        .drop(rank_col, slot_col)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _pieces(ids: np.ndarray, doc_offsets: np.ndarray, capacity: int) -> pa.ListArray:
    n_pieces = -(-np.diff(doc_offsets) // capacity)
    doc_idx = offsets_to_segment_ids(sizes_to_offsets(n_pieces))
    piece_idx = concat_ranges(0, n_pieces)
    piece_offsets = np.append(
        0, doc_offsets[doc_idx + 1] - capacity * (n_pieces[doc_idx] - 1 - piece_idx)
    )
    columns = {
        "piece": piece_idx,
        "start": piece_offsets[:-1] - doc_offsets[doc_idx],
        "length": np.diff(piece_offsets),
        "ids": binary_array(ids, piece_offsets),
    }
    pieces = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return pa.ListArray.from_arrays(sizes_to_offsets(n_pieces).astype(np.int32), pieces)


def _build_slot_runs(plan: Mapping[Configuration, int]) -> np.ndarray:
    """Return one run of slots per configuration and piece length, sorted by length."""
    runs, first_sequence = [], 0
    for configuration, n_sequences in plan.items():
        offset = 0
        for length, slots_per_sequence in Counter(configuration).items():
            runs.append(
                (length, first_sequence, n_sequences, slots_per_sequence, offset)
            )
            offset += slots_per_sequence * length
        first_sequence += n_sequences
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def _places(runs: np.ndarray, ranks: np.ndarray) -> pa.StructArray:
    lengths, first_sequences, n_sequences, slots_per_sequence, offsets = runs.T
    first_ranks = sizes_to_offsets(n_sequences * slots_per_sequence)
    run_idx = np.searchsorted(first_ranks, ranks, "right") - 1
    sequence_idx, slot_idx = np.divmod(
        ranks - first_ranks[run_idx], slots_per_sequence[run_idx]
    )
    columns = [
        first_sequences[run_idx] + sequence_idx,
        offsets[run_idx] + slot_idx * lengths[run_idx],
    ]
    return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])
