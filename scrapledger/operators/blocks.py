"""Split CSV files of any size, delivered as text blocks, into independently parsable parts.

A block can start at any offset, so the meaning of its quotes and line breaks depends on all the
preceding text. However, the parser has only three possible start states. Each block is summarized
for all three, a prefix scan over the summaries resolves its actual start state, and a single
shuffle realigns the text to record boundaries. Every part gets its file's header and is validated
and parsed like a small file.

The summaries also count the bytes before a block's first record boundary and after its last. With
the scan, these give the length of every record that spans blocks before any text is concatenated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    element_at,
    expr,
    get,
    inline,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    shiftright,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from scrapledger.functions import csv_text
from scrapledger.functions.text import is_whitespace
from scrapledger.operators.joins import lookup_join
from scrapledger.operators.landed import (
    BLANK,
    FETCH_FAILED,
    MALFORMED,
    get_max_record_bytes,
)
from scrapledger.session import materialize

# Parser states, each with a prefix that puts the parser in that state. The state after a closing
# quote is equivalent to the start of a field: another quote re-enters the quoted state.
_AT_FIELD_START, _IN_PLAIN_FIELD, _IN_QUOTES = _STATES = range(3)
_STATE_PREFIXES = ("", "x", '"')

# Each task scans the summaries of 2 ** _GROUP_BITS blocks, or as many groups of blocks.
_GROUP_BITS = 10


def split_into_parts(files: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return one row per part with the ``files`` columns, the delivery ``fault`` and the ``body``.

    ``files`` has a unique ``file`` key and ``n_blocks``. ``blocks`` has ``file``, ``block_no``,
    ``body`` and ``n_skipped``, the byte count of lines that were too long to read. Blocks are
    deduplicated. A file missing any block in ``range(n_blocks)`` is marked as failed; if
    ``n_blocks`` is null, block numbers are used only for ordering. A file with a fault yields one
    empty part. ``part`` numbers a file's parts in order.
    """
    block_no = col("block_no")
    file_metadata = files.drop("n_blocks")
    blocks = lookup_join(blocks, files.select("file", "n_blocks"), ["file"], "inner")
    blocks = blocks.where(
        coalesce((block_no >= 0) & (block_no < col("n_blocks")), lit(True))
    )
    block_states = _placed(blocks)
    faults = _find_delivery_faults(files, block_states)

    valid_states = block_states.join(
        faults.where(col("fault").isNull()), "file", "left_semi"
    )
    parts = materialize(
        _align_to_record_boundaries(
            lookup_join(blocks, valid_states, ["file", "block_no"], "inner")
        )
    )
    first_records = parts.select(
        "file", "part", csv_text.first_record(col("body")).alias("record")
    )
    headers = first_records.where(col("record") != "").groupBy("file")
    headers = headers.agg(F.min(struct("part", "record")).alias("first"))
    file_metadata = materialize(
        file_metadata.join(faults, "file").join(headers, "file", "left")
    )

    header = when(col("part") > col("first.part"), col("first.record"))
    valid_parts = lookup_join(parts, file_metadata, ["file"], "inner").where(
        col("part") >= col("first.part")
    )
    valid_parts = valid_parts.withColumn("body", concat_ws("\r\n", header, "body"))
    failed_files = file_metadata.where(col("fault").isNotNull())
    failed_files = failed_files.withColumns({"part": lit(0), "body": lit("")})
    return valid_parts.unionByName(failed_files).drop("file", "first")


def _placed(blocks: DataFrame) -> DataFrame:
    """Resolve the parser ``state`` and the ``part`` at the start of each distinct block.

    A new part starts after a block's first unquoted line break, if it has one. ``n_head`` is the
    byte count up to that line break, or the whole block if there is none. ``n_tail`` is the byte
    count after the last unquoted line break.
    """
    body = col("body")
    prefixed_bodies = [concat(lit(prefix), "body") for prefix in _STATE_PREFIXES]
    boundaries = blocks.withColumns(
        {
            "n_first": array(
                [octet_length(csv_text.first_line(text)) for text in prefixed_bodies]
            ),
            "rests": array(
                [csv_text.trailing_partial_line(text) for text in prefixed_bodies]
            ),
        }
    )
    transitions, sizes = [], []
    for state, prefix in enumerate(_STATE_PREFIXES):
        first_line_bytes = col("n_first")[state]
        partial_line = col("rests")[state]
        transitions.append(
            (first_line_bytes > 0).cast("bigint") * len(_STATES)
            + _parser_state_after(partial_line)
        )
        head_bytes = when(
            first_line_bytes > 0, first_line_bytes - len(prefix)
        ).otherwise(octet_length(body))
        tail_bytes = (
            when(first_line_bytes > 0, octet_length(partial_line))
            .otherwise(0)
            .alias("n_tail")
        )
        sizes.append(
            struct((head_bytes + col("n_skipped")).alias("n_head"), tail_bytes)
        )
    summaries = boundaries.select(
        "file",
        "block_no",
        array(transitions).alias("steps"),
        array(sizes).alias("sizes"),
        (is_whitespace(body) & (col("n_skipped") == 0)).alias("is_blank"),
    )
    summaries = materialize(summaries.distinct())
    start_positions = _compute_start_positions(
        summaries, summaries.agg(F.max("block_no")).first()[0] or 0
    )
    state = col("position") % len(_STATES)
    part = expr(f"position div {len(_STATES)}")
    block_states = summaries.join(start_positions, ["file", "block_no"]).withColumns(
        {"state": state, "part": part, "sizes": get("sizes", state.cast("int"))}
    )
    return materialize(
        block_states.select("file", "block_no", "state", "part", "sizes.*", "is_blank")
    )


def _parser_state_after(line: Column) -> Column:
    """Return the parser state at the end of a partial line."""
    return (
        when(~csv_text.has_sound_quoting(line), _IN_QUOTES)
        .when((line == "") | line.endswith(","), _AT_FIELD_START)
        .when(~line.endswith('"'), _IN_PLAIN_FIELD)
        .when(csv_text.has_sound_quoting(concat(line, lit('"'))), _IN_PLAIN_FIELD)
        .otherwise(_AT_FIELD_START)
    )


def _advance_position(position: Column, steps: Column) -> Column:
    state = position % len(_STATES)
    return position - state + get(steps, state.cast("int"))


def _compute_start_positions(summaries: DataFrame, max_block_no: int) -> DataFrame:
    """Compute each block's start ``position`` with a hierarchical prefix scan.

    Each group of blocks is summarized like a single block, and the groups are scanned recursively.
    """
    members = sort_array(collect_list(struct("block_no", "steps"))).alias("members")
    group_no = shiftright("block_no", _GROUP_BITS).alias("block_no")
    groups = summaries.groupBy("file", group_no).agg(members)
    if max_block_no >> _GROUP_BITS:
        start_states = lit(list(_STATES)).cast("array<bigint>")
        steps = transform(
            start_states,
            lambda state: aggregate("members.steps", state, _advance_position),
        )
        group_positions = _compute_start_positions(
            groups.withColumn("steps", steps), max_block_no >> _GROUP_BITS
        )
        groups = groups.join(group_positions, ["file", "block_no"])
    else:
        groups = groups.withColumn("position", lit(_AT_FIELD_START).cast("bigint"))

    def append_next_position(positions: Column, steps: Column) -> Column:
        return array_append(
            positions, _advance_position(element_at(positions, -1), steps)
        )

    positions = aggregate("members.steps", array("position"), append_next_position)
    groups = groups.select("file", "members.block_no", positions.alias("position"))
    return groups.select("file", inline(arrays_zip("block_no", "position"))).dropna()


def _find_delivery_faults(files: DataFrame, block_states: DataFrame) -> DataFrame:
    """Return ``(file, fault)``, covering the faults detectable without concatenating any text."""
    heads = block_states.select("file", "part", "is_blank", lit(1).alias("n"), "n_head")
    tails = block_states.select("file", col("part") + 1, "is_blank", lit(0), "n_tail")
    # Each part has one record that spans blocks: a block's tail plus the heads that follow it.
    part_stats = heads.union(tails).groupBy("file", "part")
    part_stats = part_stats.agg(
        F.sum("n").alias("n"),
        F.sum("n_head").alias("size"),
        F.min("is_blank").alias("is_blank"),
    )
    file_stats = part_stats.groupBy("file").agg(
        F.sum("n").alias("n"),
        F.max("size").alias("size"),
        F.min("is_blank").alias("is_blank"),
    )
    fault = (
        when(coalesce("n", lit(0)) < col("n_blocks"), FETCH_FAILED)
        .when(coalesce("is_blank", lit(True)), BLANK)
        .when(
            col("size") > get_max_record_bytes(files.sparkSession) + len("\r\n"),
            MALFORMED,
        )
    )
    return materialize(
        files.join(file_stats, "file", "left").select("file", fault.alias("fault"))
    )


def _align_to_record_boundaries(blocks: DataFrame) -> DataFrame:
    """Return ``(file, part, body)``, appending each block's first line to the preceding part."""
    body = col("body")
    prefix = get(lit(list(_STATE_PREFIXES)), col("state").cast("int"))
    first_line_length = length(csv_text.first_line(concat(prefix, body))) - length(
        prefix
    )
    split_body = array(left(body, col("n_first")), substr(body, col("n_first") + 1))
    fragments = posexplode(when(col("n_first") > 0, split_body).otherwise(array(body)))
    sorted_fragments = sort_array(collect_set(struct("block_no", "text")))
    return (
        blocks.withColumn("n_first", first_line_length)
        .select("file", "block_no", "part", fragments.alias("half", "text"))
        .groupBy("file", (col("part") + col("half")).alias("part"))
        .agg(array_join(sorted_fragments["text"], "").alias("body"))
    )
