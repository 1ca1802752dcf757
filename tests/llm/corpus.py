"""Small test corpora and helpers. All texts are synthetic, including the edge cases."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterable
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from scrapledger.llm.vocabulary import resolve_vocabulary_path
from tests.builders import make_arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's  two\n\nlines,\r\n they'll say... e.g., no.  ",
    "a<|endoftext|>b <|endoftext|> <|startoftext|>\n<|endoftext|",
    "wide  space　   and\u0085\nmore  x \x1c y  z",
    "ΟΔΟΣ. İstanbul é ́ ß ǅ 漢字かな 한글 \N{AUTOMOBILE}\N{AUTOMOBILE} 12345 ½",
    "\x00 nul \x00\x00 ﻿ \U0010ffff",
    "x" * 5000,
]

_SYLLABLES = "ba be ci do en fa go hu in ja ke lo mi nu or pa re si tu ve wa yo ze the ing".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def document_rows(texts: Iterable[str | None | tuple]) -> list[tuple]:
    """Build document rows from texts (numbered from 0) or ``(doc_id, text)`` pairs."""
    pairs = [
        item if isinstance(item, tuple) else (n, item) for n, item in enumerate(texts)
    ]
    return [
        (doc_id, text, "en", "web", text and len(text) or 0) for doc_id, text in pairs
    ]


def documents(
    spark: SparkSession, texts: Iterable[str | None | tuple] = ()
) -> DataFrame:
    """Build a DataFrame from :func:`document_rows`, coalesced to two partitions."""
    return spark.createDataFrame(
        make_arrow_table(DOCUMENTS_SCHEMA, document_rows(texts))
    ).coalesce(2)


def write_documents(folder: Path, rows: Iterable[tuple]) -> str:
    """Write the rows to ``documents.parquet`` in ``folder`` and return the directory path."""
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), folder / "documents.parquet"
    )
    return str(folder)


def read_texts(data_dir: str) -> dict[int, str]:
    """Read document texts keyed by id, replacing nulls with empty strings."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose dotted name needs quoting."""
    return df.withColumns({name: lit("theirs") for name in (*names, "odd.name")})


def words_of(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def encode_with_reference_tokenizer(
    vocabulary: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each full text to token ids with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def pack_ids(ids: list[int]) -> bytes:
    """Pack ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def ids_crc32(ids: list[int]) -> int:
    """Return the CRC-32 checksum of the :func:`pack_ids` output."""
    return zlib.crc32(pack_ids(ids))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def max_group_size(map_groups_spy: Mock) -> int:
    """Return the row count of the largest in-memory group across recorded ``map_groups`` calls."""
    count_dfs = [
        df.groupBy(*keys).count() for (df, keys, *_), _ in map_groups_spy.call_args_list
    ]
    return max(count_df.agg(F.max("count")).first()[0] or 0 for count_df in count_dfs)


def to_binary_array(texts: Iterable[str | None]) -> pa.Array:
    """Convert texts to an Arrow binary array, the format that tasks receive."""
    return pa.array([(text or "").encode() for text in texts], pa.binary())
