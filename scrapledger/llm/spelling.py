"""Group the spelling variants in a corpus by canonical form."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from scrapledger.llm.variable_grams import GramIndexConfig, find_single_edit_pairs
from scrapledger.operators.joins import balanced_join
from scrapledger.session import stored

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


def extract_word_occurrences(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return ``(doc_id, word)`` for every match of ``pattern`` in each text, with A-Z lowercased.

    Null and empty texts produce no rows. Duplicate input rows are not deduplicated.
    """
    matches = explode(regexp_extract_all("text", lit(pattern), 0))
    raw_word = col("run")
    # Both branches are equivalent for ASCII, but lower() is several times faster than translate().
    lowered = when(
        octet_length(raw_word) == length(raw_word), lower(raw_word)
    ).otherwise(translate(raw_word, ascii_uppercase, ascii_lowercase))
    return docs.select("doc_id", matches.alias("run")).select(
        "doc_id", lowered.alias("word")
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_frequency_ratio: int = 2,
    index: GramIndexConfig = GramIndexConfig(),
) -> DataFrame:
    """Map each word that meets ``min_length`` and ``min_count`` to its canonical form.

    Return ``(word, form, root, n, n_near, form_n)``. ``n`` is the word's frequency, and ``n_near``
    counts its neighbours: the words at edit distance 1 (one inserted, deleted or substituted code
    point). ``form`` is the most frequent neighbour, with ties broken by code point order, provided
    it occurs at least ``min_frequency_ratio`` times as often as the word; otherwise ``form`` and
    ``form_n`` are null. ``root`` is the end of the chain of forms, or the word itself if it has no
    form.

    Null and empty words are dropped, words can be any length, and only the ``word`` column is read.
    """
    if min_length < 1 or min_frequency_ratio <= 1:
        raise ValueError("min_length must be at least 1, and dominance above 1")
    word_counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    # A single condition is not pushed below the aggregate, so it runs once per distinct word.
    is_eligible = when(col("n") >= min_count, length("word") >= min_length)
    words = stored(
        word_counts.where(is_eligible).withColumn("id", monotonically_increasing_id()),
        "words",
    )

    forms = stored(
        _assign_canonical_forms(
            words, find_single_edit_pairs(words, index), min_frequency_ratio
        ),
        "forms",
    )
    forms_with_roots = balanced_join(
        forms, _resolve_root_forms(forms).hint("merge"), ["next"]
    )
    root = coalesce("root", "next").alias("root")
    return forms_with_roots.select("word", "form", root, "n", "n_near", "form_n")


def _assign_canonical_forms(
    words: DataFrame, pairs: DataFrame, min_frequency_ratio: int
) -> DataFrame:
    """Return each word's neighbour count, canonical form and ``next`` (its form, or itself)."""
    directed_edges = [
        struct(
            col(f"{src}.word"),
            col(f"{src}.n"),
            struct((-col(f"{dst}.n")).alias("rarity"), col(f"{dst}.word")).alias(
                "near"
            ),
        )
        for src, dst in (("one", "other"), ("other", "one"))
    ]
    candidates = pairs.select(inline(array(directed_edges)))
    candidates = candidates.unionByName(
        words.select("word", "n"), allowMissingColumns=True
    )
    best_candidates = candidates.groupBy("word", "n").agg(
        count("near").alias("n_near"), F.min("near").alias("near")
    )
    form = when(-col("near.rarity") >= min_frequency_ratio * col("n"), col("near"))
    words_with_forms = best_candidates.withColumns(
        {"form": form["word"], "form_n": -form["rarity"]}
    ).drop("near")
    return words_with_forms.withColumn("next", coalesce("form", "word"))


def _resolve_root_forms(forms: DataFrame) -> DataFrame:
    """Return ``(next, root)`` for the canonical forms that themselves map to another form.

    Uses pointer jumping, which doubles the distance covered in each iteration. Chains are short
    because word frequency grows geometrically along them.
    """
    edges = forms.where(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    referenced_forms = edges.select(col("root").alias("word")).distinct()
    pointers = stored(
        edges.join(referenced_forms.hint("merge"), "word", "left_semi"), "roots"
    )
    while True:
        next_hops = pointers.select("word", "root").toDF("root", "further")
        joined_df = balanced_join(
            pointers.select("word", "root"), next_hops.hint("merge"), ["root"]
        )
        pointers = stored(
            joined_df.withColumn("root", coalesce("further", "root")), "roots"
        )
        if pointers.where(col("further").isNotNull()).isEmpty():
            return pointers.select(col("word").alias("next"), "root")
