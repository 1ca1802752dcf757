"""Test that packing places each piece once, contiguously, in a near-optimal number of sequences."""

from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from scrapledger.llm import queries
from scrapledger.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from scrapledger.llm.packing_plan import best_fit, plan_sequences
from scrapledger.llm.recipe import BYTE_BPE
from scrapledger.llm.vocabulary import resolve_vocabulary_path
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    ids_crc32,
    encode_with_reference_tokenizer,
    pack_ids,
    read_texts,
    with_clashing_columns,
)


def count_sequences(plan, histogram, capacity):
    """Validate the plan against the length histogram and capacity; return its sequence count."""
    packed_counts = Counter()
    for pattern, n_sequences in plan.items():
        assert 0 < sum(pattern) <= capacity and n_sequences > 0
        for length in pattern:
            packed_counts[length] += n_sequences
    assert packed_counts == Counter(histogram)
    return sum(plan.values())


def assert_contiguous(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    return len(sequences)


@given(
    st.dictionaries(
        st.integers(1, 24), st.integers(0, 9) | st.integers(0, 500), max_size=8
    )
)
@settings(max_examples=100, deadline=None, database=None)
def test_every_plan_places_each_piece_once(histogram):
    for planner in (plan_sequences, best_fit):
        count_sequences(planner(histogram, 24), histogram, 24)


@pytest.mark.parametrize("scale", [100, 10**10])
def test_planner_is_near_optimal_on_best_fit_worst_case(scale):
    histogram = {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}
    assert count_sequences(best_fit(histogram, 100), histogram, 100) == 11 * scale
    assert (
        count_sequences(plan_sequences(histogram, 100), histogram, 100)
        <= 9.01 * scale + 1
    )


@pytest.mark.parametrize("n_pieces", [200, 30_000])
def test_realistic_document_lengths_need_minimal_padding(n_pieces):
    lengths = (
        np.random.default_rng(1).lognormal(6.5, 1, n_pieces).astype(int) % 2048 + 1
    )
    histogram = Counter(lengths.tolist())
    n_sequences = count_sequences(plan_sequences(histogram, 2048), histogram, 2048)
    assert n_sequences <= 1.0001 * lengths.sum() / 2048 + 2


@pytest.mark.parametrize("seed", range(25))
def test_small_plan_is_within_one_sequence_of_brute_force_optimum(seed):
    @cache
    def count_min_sequences(lengths, free_capacity=0):
        """Find the minimum by trying each piece next, opening a sequence if it does not fit."""
        remaining_by_length = {
            n: lengths[:i] + lengths[i + 1 :] for i, n in enumerate(lengths)
        }
        costs = (
            (
                count_min_sequences(rest, free_capacity - n)
                if n <= free_capacity
                else 1 + count_min_sequences(rest, 24 - n)
            )
            for n, rest in remaining_by_length.items()
        )
        return min(costs, default=0)

    rng = np.random.default_rng(seed)
    lengths = tuple(sorted(rng.choice(rng.integers(3, 17, 5), 20).tolist()))
    n_sequences = count_sequences(
        plan_sequences(Counter(lengths), 24), Counter(lengths), 24
    )
    assert (
        count_min_sequences(lengths) <= n_sequences <= count_min_sequences(lengths) + 1
    )


def test_sequence_packing(spark, corpus):
    texts, expected = read_texts(corpus), []
    for doc_id, ids in zip(
        texts, encode_with_reference_tokenizer(BYTE_BPE, texts.values())
    ):
        ids = [*ids, 0]
        ends = range(len(ids), 0, -2048)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, ids_crc32(ids[start:end]))
            )
    rows = queries.sequence_packing(spark, corpus).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    best_fit_count = sum(best_fit(Counter(row.length for row in rows), 2048).values())
    assert assert_contiguous(rows, 2048) <= best_fit_count


def test_assembled_sequences_preserve_token_ids(spark):
    rows = [(None, "a b"), (1, "c d e"), (1, "c d e"), (2, None), (3, "f g h i j")]
    docs = with_clashing_columns(documents(spark, rows), "pieces", "length")
    pieces = chunk_documents(
        docs, resolve_vocabulary_path(BYTE_BPE), capacity=9, end_id=0
    )
    packed = pack_pieces(with_clashing_columns(pieces, "offset", "_rank"), capacity=9)
    actual = [
        (doc_id, sequence.ids[4 * start : end and 4 * end])
        for sequence in assemble_sequences(packed.where("_rank = 'theirs'")).collect()
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], None]
        )
    ]
    doc_ids, texts = zip(*rows)
    encoded = [
        pack_ids([*ids, 0]) for ids in encode_with_reference_tokenizer(BYTE_BPE, texts)
    ]
    assert_same_rows(actual, zip(doc_ids, encoded))


def test_equal_length_pieces_are_balanced_across_partitions(spark, settings):
    settings("spark.sql.shuffle.partitions", 3)
    pieces = (
        spark.range(3000)
        .toDF("doc_id")
        .withColumns({"piece": lit(0), "length": lit(3)})
    )
    rows = (
        pack_pieces(pieces, capacity=10)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert assert_contiguous(rows, 10) == 1000
    assert max(Counter(row.task for row in rows).values()) < 1100


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    pieces = make_df(spark, "doc_id bigint, piece int, length bigint", [(1, 0, length)])
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(pieces, capacity=10)
