"""Find all word pairs at edit distance 1 using an inverted index of variable-length grams.

Implements VGRAM (Li, Wang and Yang, 2007). At each position in a word, a gram is extended while it
is in the dictionary of frequent grams, so common substrings yield long grams with short posting
lists. One edit affects a bounded number of a word's grams, so a match must appear in the posting
lists of all the others. The lists are merged with a join, candidates are count-filtered against
that lower bound, and the remaining pairs are verified.

Posting lists are keyed by word length, position and gram. Grams are capped at half the word length,
so no edit affects all of them: the lower bound is at least 1, and every word can use the index.

Words that share their first or second half land in the same posting list regardless of gram length.
These skewed lists are bisected repeatedly by possible edit position to keep the work linear.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    regexp_extract_all,
    right,
    shiftright,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from scrapledger.llm.arrays import to_python_list
from scrapledger.llm.frames import map_batches, get_shuffle_partitions
from scrapledger.operators.joins import lookup_join
from scrapledger.session import stored

# Padding character added to both ends of each word.
_EDGE = " "
_ENTRIES = (
    "id bigint, word string, letters int, letter_pairs int, "
    "is_longer boolean, n_needed int, merged array<bigint>, listed array<bigint>"
)
_PARITY_BITS = 31


@dataclass(frozen=True)
class GramIndexConfig:
    """Settings for splitting words into grams. They affect performance only, not the results.

    A gram is frequent if it occurs more than ``max_frequency`` times. That threshold is raised as
    needed to keep the broadcast dictionary within ``max_entries``. A frequent gram's posting list
    is split if it has more than ``max_list`` members or is probed by more than that many words.
    """

    min_gram: int = 2
    max_gram: int = 8
    max_frequency: int = 100
    max_entries: int = 500_000
    max_list: int = 2048

    def __post_init__(self):
        if not 1 <= self.min_gram <= self.max_gram:
            raise ValueError("min_gram must lie between 1 and max_gram")


def find_single_edit_pairs(
    words: DataFrame, index: GramIndexConfig = GramIndexConfig()
) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as struct columns ``one`` and ``other``.

    An edit inserts, deletes or substitutes one code point. ``words`` must be a materialized table
    with a unique integer ``id`` and a unique, non-empty ``word``.
    """
    frequent_grams = words.sparkSession.sparkContext.broadcast(
        find_frequent_grams(words, index)
    )
    partitioned_df = words.select("id", "word").repartition(
        get_shuffle_partitions(words), "id"
    )
    entries_df = map_batches(
        partitioned_df,
        lambda batch: _build_index_entries(batch, frequent_grams.value, index),
        _ENTRIES,
    )
    candidates_df = _merge_lists(
        _build_bounded_posting_lists(stored(entries_df, "grams"), index.max_list)
    )
    for side in ("one", "other"):
        side_df = words.select(col("id").alias(f"{side}_id"), struct("*").alias(side))
        candidates_df = candidates_df.join(side_df.hint("merge"), f"{side}_id")
    length_diff = F.length("one.word") - F.length("other.word")
    is_canonical_order = (length_diff > 0) | (
        (length_diff == 0) & (col("one_id") < col("other_id"))
    )
    is_single_edit = levenshtein("one.word", "other.word", 1) == 1
    return candidates_df.where(is_canonical_order & is_single_edit).select(
        "one", "other"
    )


def find_frequent_grams(words: DataFrame, index: GramIndexConfig) -> dict[str, int]:
    """Return the internal nodes of the pruned gram trie and their counts over all distinct words.

    Every substring of a frequent gram is also frequent, which :func:`decompose` relies on.
    """
    longest = least(lit(index.max_gram), shiftright(F.length("word") + 1, 1))
    padded = concat(lit(_EDGE), "word", lit(_EDGE))
    grams_by_size = [
        when(
            longest >= size, regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))."))
        )
        for size in range(index.min_gram, index.max_gram + 1)
    ]
    grams_df = words.select(
        explode(flatten(array_compact(array(grams_by_size)))).alias("gram")
    )
    counts_df = (
        grams_df.groupBy("gram").count().where(col("count") > index.max_frequency)
    )
    top_grams = counts_df.orderBy(desc("count")).limit(index.max_entries + 1).toArrow()
    frequencies = dict(zip(*top_grams.to_pydict().values()))
    threshold = min(frequencies.values()) if len(frequencies) > index.max_entries else 0
    return {
        gram: frequency
        for gram, frequency in frequencies.items()
        if frequency > threshold
    }


def decompose(
    padded_word: str, frequent_grams: Mapping[str, int], shortest: int, longest: int
) -> list[tuple[int, int]]:
    """Return the ``(start, end)`` span of each gram, skipping any contained in the previous one."""
    spans, prev_end, size = [], 0, len(padded_word)
    for start in range(size - shortest + 1):
        end = max(prev_end, start + shortest)
        max_end = min(start + longest, size)
        while end < max_end and padded_word[start:end] in frequent_grams:
            end += 1
        if end > prev_end:
            spans.append((start, prev_end := end))
    return spans


def max_grams_lost_per_edit(spans: list[tuple[int, int]]) -> int:
    """Return the maximum number of grams lost by deleting or substituting one code point.

    An edit invalidates the grams that overlap it, and may extend an earlier gram so that it
    subsumes the next one.
    """
    deltas = [0] * (spans[-1][1] + 1)
    for start, end in spans:
        deltas[max(start - 1, 0)] += 1
        deltas[end] -= 1
    return max(accumulate(deltas))


def _build_index_entries(
    batch: pa.RecordBatch, frequent_grams: Mapping[str, int], index: GramIndexConfig
) -> Iterator[list]:
    """Build each word's posting list keys for matching words of equal length or one shorter."""
    rows = []
    for word_id, word in zip(
        to_python_list(batch["id"]), to_python_list(batch["word"])
    ):
        padded = f"{_EDGE}{word}{_EDGE}"
        code_points = list(map(ord, padded))
        parities = _parity(code_points), _parity(
            a * (b + 7) >> 1 for a, b in pairwise(code_points)
        )
        for length, shifts in ((len(word), (0,)), (len(word) - 1, (0, 1))):
            if not length:
                continue
            longest = min(index.max_gram, (length + 1) // 2)
            spans = decompose(
                padded, frequent_grams, min(index.min_gram, longest), longest
            )
            grams = [(padded[start:end], start) for start, end in spans]
            n_affected = max_grams_lost_per_edit(spans)
            selected_grams = _prune_frequent_grams(
                grams, frequent_grams, n_affected + 1
            )
            probe_grams = [
                (gram, pos - shift) for gram, pos in selected_grams for shift in shifts
            ]
            is_longer = length < len(word)
            n_needed = len(selected_grams) - n_affected
            probe_keys = _posting_list_keys(length, probe_grams, frequent_grams)
            member_keys = (
                [] if is_longer else _posting_list_keys(length, grams, frequent_grams)
            )
            rows.append(
                (word_id, word, *parities, is_longer, n_needed, probe_keys, member_keys)
            )
    if rows:
        yield list(map(list, zip(*rows)))


def _prune_frequent_grams(
    grams: list[tuple], frequent_grams: Mapping[str, int], min_grams: int
) -> list:
    """Drop frequent grams, longest posting lists first, keeping at least ``min_grams`` grams."""
    frequencies = [frequent_grams.get(gram, 0) for gram, _ in grams]
    sorted_grams = [gram for _, gram in sorted(zip(frequencies, grams))]
    return sorted_grams[: max(min_grams, frequencies.count(0))]


def _posting_list_keys(
    length: int, grams: list[tuple], frequent_grams: Mapping[str, int]
) -> list[int]:
    """Hash each positional gram to a posting list key, which is negative for frequent grams.

    A hash collision combines two posting lists, which can only add candidates.
    """
    keys = (
        xxh3_64_intdigest(f"{length} {pos} {gram}".encode()) >> 1 for gram, pos in grams
    )
    return [
        ~key if gram in frequent_grams else key for key, (gram, _) in zip(keys, grams)
    ]


def _parity(values: Iterable[int]) -> int:
    bits = 0
    for value in values:
        bits ^= 1 << value % _PARITY_BITS
    return bits


def _build_bounded_posting_lists(entries_df: DataFrame, max_list: int) -> DataFrame:
    """Return a row for each posting ``list`` that a word belongs to (``is_member``) or probes.

    The dictionary threshold already bounds the lists of rare grams, so only frequent grams are
    checked for skew. A list that cannot be split further holds words that differ at a single
    position, so it is bounded by the alphabet size.
    """
    members_df, probes_df = (
        entries_df.withColumns(
            {"list": explode(name), "is_member": lit(name == "listed")}
        )
        for name in ("listed", "merged")
    )
    length = F.length("word") - col("is_longer").cast("int")
    postings_df = members_df.union(probes_df).drop("listed", "merged")
    postings_df = postings_df.withColumns(
        {"length": length, "first": lit(0), "end": length}
    )
    bounded_dfs = [postings_df.where("list >= 0")]
    pending_df = postings_df.where("list < 0")
    side_counts = count_if("is_member"), count_if(~col("is_member"))
    is_skewed = (greatest(*side_counts) > max_list) & (
        F.max(col("end") - col("first")) > 1
    )
    flag_exprs = is_skewed.alias("is_crowded"), (least(*side_counts) > 0).alias(
        "has_pairs"
    )
    while True:
        skewed_df = (
            pending_df.groupBy("list")
            .agg(*flag_exprs)
            .where("is_crowded")
            .drop("is_crowded")
        )
        skewed_df = stored(skewed_df, "crowded-lists")
        if skewed_df.isEmpty():
            return reduce(DataFrame.unionByName, bounded_dfs, pending_df)
        flagged_df = lookup_join(pending_df, skewed_df, ["list"])
        bounded_dfs.append(
            flagged_df.where(col("has_pairs").isNull()).drop("has_pairs")
        )
        pending_df = stored(
            _bisect_posting_lists(flagged_df.where("has_pairs").drop("has_pairs")),
            "halved-lists",
        )


def _bisect_posting_lists(rows: DataFrame) -> DataFrame:
    """Split each posting list at its range midpoint, re-keying words by prefix and by suffix.

    The edit lies between ``first`` and ``end``, so a matching pair shares at least one new key.
    """
    midpoint = shiftright(col("first") + col("end"), 1)
    subranges = [
        (col("first"), midpoint, right("word", col("length") - midpoint)),
        (midpoint, col("end"), left("word", midpoint)),
    ]
    sublists = [
        struct(
            xxhash64("list", end, affix).alias("list"),
            start.alias("first"),
            end.alias("end"),
        )
        for start, end, affix in subranges
    ]
    return rows.select(
        *rows.drop("list", "first", "end").columns, inline(array(sublists))
    )


def _merge_lists(rows: DataFrame) -> DataFrame:
    """Return candidate ``(one_id, other_id)`` pairs that share at least ``n_needed`` posting lists.

    One edit flips the parity of at most two characters and four bigrams. Pairs that differ by more
    are filtered out within the join, so a list's full cross product is never materialized.
    """
    members_df = rows.where("is_member").select("list", "id", "letters", "letter_pairs")
    members_df = members_df.toDF(
        "list", "other_id", "other_letters", "other_letter_pairs"
    )
    probes_df = rows.where("not is_member")
    n_char_diffs, n_bigram_diffs = (
        bit_count(col(name).bitwiseXOR(col(f"other_{name}")))
        for name in ("letters", "letter_pairs")
    )
    is_canonical_order = col("is_longer") | (col("id") < col("other_id"))
    return (
        members_df.join(probes_df.hint("merge"), "list")
        .where((n_char_diffs <= 2) & (n_bigram_diffs <= 4) & is_canonical_order)
        .groupBy(col("id").alias("one_id"), "other_id")
        .agg((count("*") >= F.min("n_needed")).alias("is_candidate"))
        .where("is_candidate")
        .drop("is_candidate")
    )
