"""Test spelling variant grouping against an all-pairs comparison. All test data is synthetic."""

from collections import Counter
from itertools import combinations, product
from os.path import commonprefix
from random import Random
from unittest.mock import Mock

import pytest

from scrapledger.llm import variable_grams
from scrapledger.llm.spelling import group_variants, extract_word_occurrences
from scrapledger.llm.variable_grams import (
    GramIndexConfig,
    decompose,
    find_frequent_grams,
    max_grams_lost_per_edit,
)
from scrapledger.operators.joins import SALT_ROWS_SETTING
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, with_clashing_columns


def is_within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    prefix_len = len(commonprefix([shorter, longer]))
    return (
        longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def reference_variants(counts, min_length=5, min_count=3):
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {word: [] for word in counts}
    for left, right in combinations(counts, 2):
        if abs(len(left) - len(right)) < 2 and is_within_one_edit(left, right):
            neighbours[left].append(right)
            neighbours[right].append(left)
    best_matches = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbours[word]
    }
    preferred_forms = {
        word: form
        for word, form in best_matches.items()
        if counts[form] >= 2 * counts[word]
    }
    for word, n in counts.items():
        root, form = word, preferred_forms.get(word)
        while root in preferred_forms:
            root = preferred_forms[root]
        yield word, form, root, n, len(neighbours[word]), counts.get(form)


def make_words_df(spark, counts):
    return make_df(
        spark, "word string", [(word,) for word in Counter(counts).elements()]
    )


@pytest.mark.parametrize(
    "index",
    [
        GramIndexConfig(),
        GramIndexConfig(1, 4, max_frequency=0),
        GramIndexConfig(3, 9, 5, max_entries=40),
        GramIndexConfig(max_frequency=0, max_list=1),
    ],
    ids=["default", "all frequent", "small dictionary", "all crowded"],
)
def test_finds_all_pairs_among_similar_words_of_any_length(spark, settings, index):
    settings(SALT_ROWS_SETTING, 1)
    rng, alphabet = Random(7), "ab é\N{AUTOMOBILE}"
    words = [
        "".join(word) for size in range(1, 7) for word in product("ab", repeat=size)
    ]
    words += [
        "".join(rng.choices(alphabet, [9, 6, 1, 2, 1], k=n)) for n in range(1, 25)
    ]
    for _ in range(900):
        word = rng.choice(words[-60:])
        position = rng.randrange(len(word))
        words.append(
            word[:position] + rng.choice(alphabet) + word[position + rng.randrange(2) :]
        )
    counts = {word: rng.choice([1, 1, 2, 4, 9]) for word in words}
    result = group_variants(
        make_words_df(spark, counts), min_length=1, min_count=1, index=index
    )
    assert_same_rows(result, reference_variants(counts, min_length=1, min_count=1))


def test_posting_lists_stay_bounded_for_words_with_common_prefix(spark, monkeypatch):
    monkeypatch.setattr(
        variable_grams, "_merge_lists", Mock(wraps=variable_grams._merge_lists)
    )
    suffixes = [
        "".join(letters) for n in (3, 4) for letters in product("abcdef", repeat=n)
    ]
    counts = {f"inter{suffix}": 3 + n % 5 for n, suffix in enumerate(suffixes)}
    result = group_variants(
        make_words_df(spark, counts), index=GramIndexConfig(2, 8, 20, max_list=50)
    )
    assert_same_rows(result, reference_variants(counts))
    (postings,) = variable_grams._merge_lists.call_args.args
    assert postings.groupBy("list", "is_member").count().where("count > 50").isEmpty()


def test_handles_variant_chains_ties_and_very_long_words(spark):
    chain = {"b" * step + "a" * (9 - step): 3 * 2**step for step in range(9)}
    ties = {"house": 3, "mouse": 6, "louse": 6, "horse": 5, "hose": 50, "houses": 2}
    long_words = {"xy" * 3000: 8, "xy" * 1500 + "y" + "xy" * 1499: 3}
    counts = chain | ties | long_words
    df = with_clashing_columns(
        make_words_df(spark, counts | {None: 4, "": 4}), "n", "id", "root"
    )
    expected = list(reference_variants(counts))
    assert ("aaaaaaaaa", "baaaaaaaa", "bbbbbbbba", 3, 1, 6) in expected
    assert ("house", "louse", "louse", 3, 3, 6) in expected
    assert_same_rows(group_variants(df), expected)


def test_empty_input_returns_no_rows(spark):
    result = group_variants(extract_word_occurrences(documents(spark)))
    assert result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert result.isEmpty()


def test_only_ascii_letters_are_lowercased(spark):
    rows = [(1, "ÉTÉ It's×2 Āb"), (2, None), (3, ""), (None, "A"), (None, "A")]
    docs = with_clashing_columns(documents(spark, rows), "run", "word")
    expected = [(1, "ÉtÉ"), (1, "it"), (1, "s×"), (1, "b"), (None, "a"), (None, "a")]
    assert_same_rows(extract_word_occurrences(docs), expected)


def test_extends_frequent_grams_and_bounds_grams_lost_per_edit(spark):
    words = make_df(
        spark, "word string", [(f"{prefix}tion",) for prefix in ("na", "mo", "ac")]
    )
    frequent_grams = find_frequent_grams(words, GramIndexConfig(max_frequency=2))
    assert frequent_grams == dict.fromkeys(
        ["ti", "io", "on", "n ", "tio", "ion", "on "], 3
    )
    assert (
        find_frequent_grams(words, GramIndexConfig(max_frequency=0, max_entries=8))
        == frequent_grams
    )

    padded = " nations "
    grams = decompose(padded, frequent_grams, shortest=2, longest=4)
    assert [padded[start:end] for start, end in grams] == [
        " n",
        "na",
        "at",
        "tion",
        "ions",
        "s ",
    ]
    assert max_grams_lost_per_edit(grams) == 3
