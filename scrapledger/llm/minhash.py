"""Near-duplicate detection using b-bit MinHash (Li and König, 2010) with exact verification.

1. Compute MinHash values from each text's shingles. LSH bands of these values give the bucket
   keys, and their lowest bits are packed into a signature. Documents with identical shingle sets
   are deduplicated before the next step.
2. Documents that share a bucket are candidates. Overlapping buckets are merged into a candidate
   group (the ``family`` column), so a text is shuffled once rather than once per band.
3. Within a group, estimate similarities from bit counts over the signatures, then verify the pairs
   that may reach the threshold on their full shingle sets. Only the links needed to span each
   connected component are emitted.
4. A group too large for one task is hash-partitioned into blocks twice, with different salts,
   which connects true duplicates at linear cost. Residual members, those outside the group's
   largest component, are then compared with every block, so no candidate is skipped. If there are
   many, an upper bound on similarity first prunes those that cannot link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from scrapledger.llm.arrays import sizes_to_offsets, to_numpy_columns, segment_sums
from scrapledger.llm.blocks import (
    explode_to_tiles,
    find_oversized_groups,
    with_block_counts,
)
from scrapledger.llm.components import connected_components
from scrapledger.llm.frames import (
    deduplicate_documents,
    map_groups,
    unique_column_name,
    to_utf8_bytes,
    with_derived_text_columns,
)
from scrapledger.llm.words import mix_hash64, compute_shingle_sets
from scrapledger.session import stored

_SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, bands array<bigint>, signature array<bigint>"
)
_TILE_KEY = ("family", "low", "high")
# Work is partitioned by "row", which also distinguishes different texts that share an id.
_ROW_KEY = ["doc_id", "row"]
_SHINGLES_PER_CHUNK = 512
# Block size is measured in documents of this many shingles; longer documents are weighted more.
_TYPICAL_SHINGLE_COUNT = 1024
# Pairs are verified unless their estimate is this many standard errors below the threshold.
_ESTIMATE_MARGIN = 5
# Shuffling a group's shingles costs about as much as replicating each text to this many tiles.
_BLOCKS_WORTH_SIFTING = 8


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity definition and LSH search parameters.

    With the defaults, the LSH false negative rate is five in a million for a pair exactly at the
    threshold, and six in a billion at similarity 0.85. ``block_size`` only limits work per task.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 256
    bits: int = 2
    n_bands: int = 40
    band_rows: int = 6
    block_size: int = 512
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.n_hashes * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and the signature whole 64-bit words"
            )
        if self.n_bands * self.band_rows > self.n_hashes:
            raise ValueError("the bands need more hashes than there are")

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash values: its minimum under each of ``n_hashes`` permutations."""
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(0, 2**32, self.n_hashes, np.uint32) | 1
        minima = np.full((len(shingle_sets), self.n_hashes), 2**32 - 1, np.uint32)
        for set_minima, shingles in zip(minima, shingle_sets):
            odd_hashes = (shingles >> 32).astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _SHINGLES_PER_CHUNK):
                permuted = (
                    odd_hashes[start : start + _SHINGLES_PER_CHUNK, None] * multipliers
                )
                np.minimum(set_minima, permuted.min(axis=0), out=set_minima)
        # Products of odd numbers are odd, so the lowest bit carries no information.
        return minima >> 1

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Hash each band of full-width MinHash values into an LSH bucket key."""
        bands = minima[:, : self.n_bands * self.band_rows].reshape(
            -1, self.n_bands, self.band_rows
        )
        keys = np.arange(1, self.n_bands + 1, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = mix_hash64(keys) + bands[:, :, row]
        return keys

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the lowest ``bits`` bits of each MinHash value into 64-bit words."""
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = (minima & (2**self.bits - 1)).reshape(len(minima), -1, len(shifts))
        return np.bitwise_or.reduce(low_bits << shifts, axis=2)

    def estimates(self, signatures: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of every pair of signatures.

        The estimate corrects for different MinHash values whose low bits collide by chance.
        """
        low_bit_mask = np.uint64(sum(1 << shift for shift in range(0, 64, self.bits)))
        n_mismatches = np.zeros((len(signatures),) * 2, np.float32)
        for words in signatures.T:
            diff_bits = words[:, None] ^ words
            for step in range(self.bits.bit_length() - 1):
                diff_bits |= diff_bits >> np.uint64(2**step)
            n_mismatches += np.bitwise_count(diff_bits & low_bit_mask)
        collision_prob = 2.0**-self.bits
        return (1 - n_mismatches / self.n_hashes - collision_prob) / (
            1 - collision_prob
        )

    def exact_threshold(self) -> Fraction:
        """Return the threshold as a fraction, to avoid rounding errors for pairs exactly on it."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def lowest_estimate(self) -> float:
        """Return the minimum estimated similarity a pair needs to go on to verification."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.n_hashes) / (
            1 - collision_prob
        )
        return self.threshold - _ESTIMATE_MARGIN * std_error


def near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Shingles are the distinct word n-grams of the full ``text``, with A-Z lower-cased; a text
    shorter than one n-gram is a single shingle. Two documents are linked if the Jaccard similarity
    of their shingles reaches the threshold. ``component_id`` is the smallest id in the connected
    component, and that document is kept.

    Texts that are null or have no words are never linked. Neither are rows with a null id, which
    are kept and have no component. Rows that share an id count as one document with the union of
    their links. Long texts are not truncated, and each shingle takes 8 bytes of task memory.
    """
    deduplicated, digest = deduplicate_documents(docs)
    doc_id = col("doc_id").cast("bigint")
    columns = [doc_id, doc_id.bitwiseXOR(digest).alias("row"), "text"]
    texts = docs.select(columns)
    sketched = with_derived_text_columns(
        texts,
        _SKETCH_SCHEMA,
        lambda: partial(_compute_sketches, minhash),
        to_utf8_bytes("text"),
    )
    sketches = stored(sketched.drop("text"), "sketches")
    linkable = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))

    digest_groups = linkable.groupBy("digest").agg(
        F.min("doc_id").alias("other"), count("*").alias("n")
    )
    exact_duplicates = linkable.join(
        stored(digest_groups.where(col("n") > 1), "originals"), "digest"
    )
    exact_duplicates = stored(
        exact_duplicates.where("doc_id != other").select(*_ROW_KEY, "other"), "copies"
    )
    representatives = linkable.join(exact_duplicates, _ROW_KEY, "left_anti")

    members = representatives.drop("bands", "digest").join(
        _find_candidate_groups(representatives), "row"
    )
    members = members.dropDuplicates([*_ROW_KEY, "family"]).join(
        deduplicated.select(columns), _ROW_KEY
    )
    links = _find_candidate_group_links(stored(members, "candidates"), minhash)
    roots = connected_components(links.unionByName(exact_duplicates.drop("row")))

    component_id = coalesce("root", "doc_id")
    return sketches.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` keeps, deduplicated on id and text."""
    duplicate_id_col = unique_column_name(docs, "copy_id")
    duplicates = (
        near_duplicates(docs, minhash)
        .where("not kept")
        .select(col("doc_id").alias(duplicate_id_col))
    )
    deduplicated, _ = deduplicate_documents(docs)
    # Duplicates grow with the corpus, so never broadcast them. A hash join avoids sorting the text.
    is_duplicate = col("doc_id") == col(duplicate_id_col)
    return deduplicated.join(duplicates.hint("shuffle_hash"), is_duplicate, "left_anti")


def _compute_sketches(minhash: MinHashConfig, texts: pa.Array) -> list:
    shingle_sets = compute_shingle_sets(texts, minhash.shingle_words)
    minima = minhash.minima(shingle_sets)
    list_columns = [
        pa.FixedSizeListArray.from_arrays(
            matrix.view(np.int64).ravel(), matrix.shape[1]
        )
        for matrix in (minhash.band_keys(minima), minhash.signatures(minima))
    ]
    return [
        list(map(len, shingle_sets)),
        list(map(xxhash.xxh3_128_digest, shingle_sets)),
        *list_columns,
    ]


def _find_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return ``(row, family)`` pairs such that rows sharing a bucket share a candidate group."""
    row_buckets = sketches.select("row", explode("bands").alias("bucket"))
    buckets = row_buckets.groupBy("bucket").agg(
        F.min("row").alias("leader"), F.max("row").alias("last")
    )
    buckets = stored(buckets.where("leader != last").drop("last"), "buckets")
    row_leaders = stored(
        row_buckets.join(buckets, "bucket").select("row", "leader").distinct(),
        "leaders",
    )
    leader_groups = stored(
        row_leaders.groupBy("row").agg(F.min("leader")).toDF("leader", "family"),
        "families",
    )
    return row_leaders.join(leader_groups, "leader").select("row", "family")


def _find_candidate_group_links(
    members: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Find links that give the same components as all verified pairs in the candidate groups."""
    oversized = find_oversized_groups(
        members, ["family"], _member_weight(), minhash.block_size
    )
    n_blocks = col("n_blocks")
    salts = when(n_blocks > 1, lit([0, 1])).otherwise(lit([0]))
    block = col("deal") * n_blocks + pmod(xxhash64("row", "deal"), n_blocks)
    salted = with_block_counts(members, oversized).withColumn("deal", explode(salts))
    tiles = salted.withColumns({"low": block, "high": block, "side": col("doc_id")})
    links = _verify_candidate_links(tiles, minhash)
    if oversized.isEmpty():
        return links

    roots = connected_components(links).toDF("doc_id", "root")
    oversized_members = members.join(oversized, "family", "left_semi").join(
        roots, "doc_id", "left"
    )
    oversized_members = oversized_members.withColumn("root", coalesce("root", "doc_id"))
    block_plan = _plan_blocks(oversized_members, minhash)
    costly_groups = block_plan.where(col("n_stray") > _BLOCKS_WORTH_SIFTING)
    if not costly_groups.isEmpty():
        linkable = _filter_linkable_members(
            oversized_members.join(costly_groups, "family", "left_semi"), minhash
        )
        oversized_members = stored(
            oversized_members.join(costly_groups, "family", "left_anti").unionByName(
                linkable
            ),
            "crowd",
        )
        block_plan = _plan_blocks(oversized_members, minhash)
    return links.unionByName(
        _verify_candidate_links(
            _build_residual_tiles(oversized_members, block_plan), minhash
        )
    )


def _filter_linkable_members(members: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Keep the members that share enough shingles with other components of their group.

    The rest cannot reach the threshold with any other component. This runs in linear time and
    prunes an entire group if its members only have a boilerplate passage in common.
    """

    def extract_shingles(texts: pa.Array) -> list:
        return [
            [
                shingle_set.view(np.int64)
                for shingle_set in compute_shingle_sets(texts, minhash.shingle_words)
            ]
        ]

    member_key = ["family", "row", "n_shingles"]
    shingle_sets = with_derived_text_columns(
        members,
        "shingles array<bigint>",
        lambda: extract_shingles,
        to_utf8_bytes("text"),
    )
    shingles = shingle_sets.select(
        *member_key, "root", explode("shingles").alias("shingle")
    )
    by_shingle = shingles.groupBy("family", "shingle")
    shared_shingles = by_shingle.agg(
        (F.min("root") < F.max("root")).alias("is_shared")
    ).where("is_shared")
    shared_shingles = stored(shared_shingles, "shingles")
    shared_counts = (
        shingles.join(shared_shingles, ["family", "shingle"])
        .groupBy(member_key)
        .count()
    )
    threshold = minhash.exact_threshold()
    can_reach_threshold = (
        col("count") * threshold.denominator >= col("n_shingles") * threshold.numerator
    )
    return members.join(
        shared_counts.where(can_reach_threshold), member_key, "left_semi"
    )


def _plan_blocks(members: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Find each group's largest component, and the block counts for it and the residual members.

    Groups with a single component are omitted.
    """
    components = members.groupBy("family", "root").agg(
        F.sum(_member_weight()).alias("weight")
    )
    max_weight = F.max("weight")
    total_weight = F.sum("weight")
    block_plan = components.groupBy("family").agg(
        F.max(struct("weight", "root"))["root"].alias("main_root"),
        ceil(max_weight / minhash.block_size).alias("n_main"),
        ceil((total_weight - max_weight) / minhash.block_size).alias("n_stray"),
    )
    return stored(block_plan.where(col("n_stray") > 0), "layout")


def _build_residual_tiles(members: DataFrame, block_plan: DataFrame) -> DataFrame:
    """Build tiles that pair members outside a group's largest component with the whole group."""
    n_main = col("n_main")
    n_residual = col("n_stray")
    row_hash = xxhash64("row")
    is_residual = col("root") != col("main_root")
    block = when(is_residual, pmod(row_hash, n_residual)).otherwise(
        n_residual + pmod(row_hash, n_main)
    )
    n_partner_blocks = when(is_residual, n_residual + n_main).otherwise(n_residual)
    assigned = members.join(block_plan, "family").withColumn("block", block)
    side = when(col("low") == col("high"), col("root")).otherwise(col("block"))
    return explode_to_tiles(
        assigned, sequence(lit(0), n_partner_blocks - 1)
    ).withColumn("side", side)


def _member_weight() -> Column:
    return ceil(col("n_shingles") / _TYPICAL_SHINGLE_COUNT)


def _verify_candidate_links(tiles: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Verify the pairs in each tile that differ in ``side``, and return spanning links."""
    tiles = tiles.select(*_TILE_KEY, "doc_id", "side", "signature", "text")
    links = map_groups(
        tiles,
        _TILE_KEY,
        partial(_find_tile_links, minhash),
        "doc_id bigint, other bigint",
    )
    return stored(links, "links")


def _find_tile_links(
    minhash: MinHashConfig, members: pa.RecordBatch, tiles: list[tuple[int, int]]
) -> Iterator[list]:
    ids, sides = to_numpy_columns(members, "doc_id", "side")
    signatures = (
        members["signature"].flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
    )
    threshold = minhash.exact_threshold()
    roots = ids.copy()
    for start, end in tiles:
        is_candidate = (
            minhash.estimates(signatures[start:end]) >= minhash.lowest_estimate()
        )
        is_candidate &= sides[start:end, None] != sides[start:end]
        candidates = np.flatnonzero(is_candidate.any(axis=0))
        if len(candidates):
            candidates = candidates[np.argsort(ids[start + candidates])]
            rows = start + candidates
            shingle_sets = compute_shingle_sets(
                members["text"].take(rows), minhash.shingle_words
            )
            roots[rows] = ids[rows][
                _cluster_shingle_sets(
                    shingle_sets,
                    is_candidate[np.ix_(candidates, candidates)],
                    threshold,
                )
            ]
    yield [ids[roots != ids], roots[roots != ids]]


def _cluster_shingle_sets(
    shingle_sets: list[np.ndarray], is_candidate: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Label each set with the lowest index in its component, skipping already connected pairs."""
    labels = np.arange(len(shingle_sets))
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    for i, shingles in enumerate(shingle_sets):
        candidates = i + np.flatnonzero(is_candidate[i, i:] & (labels[i:] != labels[i]))
        if not len(candidates):
            continue
        candidate_shingles = np.concatenate([shingle_sets[j] for j in candidates])
        is_shared = (
            shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        intersection_sizes = segment_sums(
            is_shared, sizes_to_offsets(sizes[candidates])
        )
        union_sizes = sizes[i] + sizes[candidates] - intersection_sizes
        matches = candidates[
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        ]
        merged_labels = labels[np.append(matches, i)]
        labels[np.isin(labels, merged_labels, kind="table")] = merged_labels.min()
    return labels
