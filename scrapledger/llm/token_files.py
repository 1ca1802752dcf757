"""Read and write a corpus as flat token ID files that a trainer can memory-map.

The output folder contains one part per document ID range, sorted ascending, with three files each:

- ``<part>.tokens``: concatenated token IDs, as uint16, or uint32 if the IDs require it;
- ``<part>.offsets``: each document's start offset in that file, then the end offset, as uint64;
- ``<part>.documents``: document IDs, as int64.

All files are little-endian and headerless. The ``manifest`` Parquet table lists the parts in order,
each with its ``base``, the total token count of the preceding parts. The manifest is written last
and each task attempt uses unique file names, so output from failed attempts is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from scrapledger.llm.arrays import (
    SLICE_BYTES,
    binary_array,
    chunk_by_size,
    flatten_bytes,
)
from scrapledger.llm.frames import map_batches, to_utf8_bytes, with_derived_text_columns
from scrapledger.llm.prefix_sums import KeyRanges
from scrapledger.llm.vocabulary import Encoder, broadcast_vocabulary, load_tokenizer
from scrapledger.sources import folders

_PART_SCHEMA = (
    "part bigint, name string, dtype string, n_documents bigint, n_without_id bigint, "
    "n_tokens bigint"
)
_MANIFEST_SCHEMA = f"{_PART_SCHEMA}, base bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    n_parts: int | None = None,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token IDs in ``doc_id`` order.

    A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` come first, and rows
    with a duplicate ``doc_id`` are all written, ordered by a hash of their tokens. Empty input
    produces an empty manifest. Raises ``FileExistsError`` if the folder already has a manifest.

    The shuffle carries token IDs, never the texts. Long texts are not truncated, but each
    document's token IDs must fit in a single row (up to 2 GB).
    """
    spark = docs_df.sparkSession
    folder = folders.qualify_path(spark, folder)
    if folders.exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer_json = broadcast_vocabulary(spark, tokenizer_path)
    max_token_id = max(
        end_id, *load_tokenizer(tokenizer_json.value).get_vocab().values()
    )
    dtype = "<u2" if max_token_id < 2**16 else "<u4"

    def make_encoder():
        encode = Encoder(tokenizer_json.value, end_id, dtype)
        return lambda texts: [binary_array(*encode(texts))]

    docs_df = docs_df.select(col("doc_id").cast("bigint"), "text")
    key_ranges = KeyRanges(docs_df, col("doc_id"), xxhash64("ids"), n_parts)
    encoded_df = with_derived_text_columns(
        docs_df, "ids binary", make_encoder, to_utf8_bytes("text")
    ).drop("text")
    partitioned_df = encoded_df.repartitionById(key_ranges.size, key_ranges.number())
    parts_df = partitioned_df.sortWithinPartitions(*key_ranges.order).mapInArrow(
        partial(_write_part, folder=folder, dtype=dtype), _PART_SCHEMA
    )
    parts = sorted(parts_df.collect())
    bases = accumulate((part.n_tokens for part in parts), initial=0)
    manifest_df = spark.createDataFrame(
        [(*part, base) for part, base in zip(parts, bases)], _MANIFEST_SCHEMA
    )
    manifest_df.repartition(1).write.mode("append").parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` always holds little-endian uint32
    values, regardless of the on-disk dtype.
    """
    folder = folders.qualify_path(spark, folder)
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    partitioned_df = manifest_df.repartitionById(
        max(manifest_df.count(), 1), col("part").cast("int")
    )
    return map_batches(
        partitioned_df, partial(_read_parts, folder=folder), _DOCUMENTS_SCHEMA
    )


def _write_part(
    batches: Iterator[pa.RecordBatch], folder: str, dtype: str
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    name = f"{partition_id:06d}-{uuid.uuid4().hex}"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    n_documents = n_without_id = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}/{name}.tokens") as tokens_file,
        filesystem.open_output_stream(f"{path}/{name}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{path}/{name}.documents") as documents_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            data, byte_offsets = flatten_bytes(batch["ids"])
            token_offsets = n_tokens + byte_offsets // np.dtype(dtype).itemsize
            tokens_file.write(data)
            offsets_file.write(token_offsets[1:].astype("<u8"))
            documents_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_documents += batch.num_rows
            n_without_id += batch["doc_id"].null_count
            n_tokens = int(token_offsets[-1])
    counts = {
        "n_documents": n_documents,
        "n_without_id": n_without_id,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist(
        [{"part": partition_id, "name": name, "dtype": dtype, **counts}]
    )


def _read_parts(manifest: pa.RecordBatch, folder: str) -> Iterator[list]:
    filesystem, path = _resolve_filesystem(folder)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    open_file = pa.memory_map if is_local else filesystem.open_input_file
    for part in manifest.to_pylist():
        stem = f"{path}/{part['name']}"
        dtype = np.dtype(part["dtype"])
        with (
            open_file(f"{stem}.tokens") as tokens_file,
            open_file(f"{stem}.offsets") as offsets_file,
            open_file(f"{stem}.documents") as documents_file,
        ):
            offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").astype(np.int64)
            if (
                tokens_file.size() != part["n_tokens"] * dtype.itemsize
                or offsets[-1] != part["n_tokens"]
            ):
                raise OSError(f"the files of {stem} differ from the manifest")
            is_null_id = np.arange(part["n_documents"]) < part["n_without_id"]
            doc_ids = pa.array(
                np.frombuffer(documents_file.read(), "<i8"), mask=is_null_id
            )
            token_counts = np.diff(offsets)
            for start, end in chunk_by_size(token_counts, SLICE_BYTES):
                chunk_offsets = offsets[start : end + 1] - offsets[start]
                ids = np.frombuffer(
                    tokens_file.read_buffer(chunk_offsets[-1] * dtype.itemsize), dtype
                )
                global_offsets = part["base"] + offsets[start:end]
                uint32_ids = binary_array(ids.astype("<u4"), chunk_offsets)
                yield [
                    doc_ids[start:end],
                    global_offsets,
                    token_counts[start:end],
                    uint32_ids,
                ]


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else folder)
