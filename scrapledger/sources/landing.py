"""Reading a landing folder, in either of two layouts.

A fetcher that records its responses leaves the tables ``landed_files.parquet`` and
``structure_docs.parquet``, and for API pulls that it uploads in blocks ``bulk_files.parquet`` and
``bulk_blocks.parquet``. Plain files, of any size, are laid out like this::

    <route>/<dataset>/<feed>[_<stamp>[_<attempt>]].csv    api/totals/all_20250406t021500.csv
    structure/[<order>_]<dataflow>.xml                    structure/1_SCRAP_TOT.xml

A CSV file without a stamp counts as pulled when it was last modified. Structure documents
without an order are read after those that have one, in an arbitrary but fixed order.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    substr,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
    xxhash64,
)

from scrapledger.datasets import API, DATASETS, EXPORT
from scrapledger.functions.times import parse_pull_stamp
from scrapledger.operators import landed
from scrapledger.operators.blocks import split_into_parts
from scrapledger.operators.frames import repartition_for_parsing
from scrapledger.operators.joins import lookup_join, push_down_key_filter
from scrapledger.session import materialize, observe
from scrapledger.sources import folders
from scrapledger.sources.inputs import InputTables
from scrapledger.sources.lines import join_lines

# Raw files larger than wholeFileBytes are read in parallel, in blocks of about blockBytes. Neither
# setting affects how a file is validated.
WHOLE_FILE_BYTES_SETTING = "spark.scrapledger.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 16 * 1024 * 1024
BLOCK_BYTES_SETTING = "spark.scrapledger.blockBytes"
DEFAULT_BLOCK_BYTES = 1024 * 1024

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_SKIP_LINES_FROM = "mapreduce.input.linerecordreader.line.maxlength"
_CSV_PATH = r"/([^/]+)/([^/]+)/([^/]+?)(?:_(\d{8}t\d{6})(?:_(\d+))?)?\.csv\z"
_XML_PATH = r"/(?:(\d+)_)?([^/]+)\.xml\z"


class Landing(NamedTuple):
    """Landed CSV files, split into those that fit in a single row and sets of larger files.

    Each set of larger files is paired with a function that reads the blocks of selected files.
    """

    whole: DataFrame
    in_blocks: list[tuple[DataFrame, Callable[[DataFrame], DataFrame]]]

    def keys(self) -> DataFrame:
        """Return the key and landing time of every file without reading its content."""
        dfs = [self.whole, *(files for files, _ in self.in_blocks)]
        return _union_by_name([files.select(*landed.LANDING_KEY) for files in dfs])

    def where(self, condition: Column) -> Landing:
        """Filter the files by a condition."""
        return self._only(lambda files: files.where(condition))

    def unseen(self, log_df: DataFrame) -> Landing:
        """Return files missing from the log, checkpointing their keys without reading any content.

        Their URIs and earliest landing time are pushed down so that the scans skip other files.
        """

        def filter_unseen(files: DataFrame) -> DataFrame:
            keys = files.select(*landed.LANDING_KEY, "source_uri")
            metrics = {"landing": unix_micros(F.min("landed_at"))}
            new_keys, metrics = observe(
                landed.filter_new_files(keys, log_df), materialize, metrics
            )
            min_landed_at = timestamp_micros(lit(metrics["landing"]).cast("bigint"))
            recent_files = push_down_key_filter(
                files.where(col("landed_at") >= min_landed_at), new_keys, "source_uri"
            )
            return lookup_join(recent_files, new_keys, landed.LANDING_KEY, "left_semi")

        return self._only(filter_unseen)

    def texts_and_status(self) -> tuple[DataFrame, DataFrame]:
        """Return CSV text (one or more rows per file) and each file's ``landed.get_file_status``."""
        status = landed.get_file_status(self.whole)
        if not self.in_blocks:
            return self.whole, status
        parts = _union_by_name(
            [
                split_into_parts(files, read_blocks(files))
                for files, read_blocks in self.in_blocks
            ]
        )
        multipart_status = landed.combine_part_statuses(landed.get_file_status(parts))
        return _union_by_name([self.whole, parts]), _union_by_name(
            [status, multipart_status]
        )

    def _only(self, filter_fn: Callable[[DataFrame], DataFrame]) -> Landing:
        in_blocks = [
            (filter_fn(files), read_blocks) for files, read_blocks in self.in_blocks
        ]
        return Landing(filter_fn(self.whole), in_blocks)


def read_landing(
    spark: SparkSession, folder: str, route: str | None = None, uploads: bool = True
) -> Landing:
    """Read the CSV files of one or both routes, optionally including pulls uploaded in blocks."""
    inputs = InputTables(spark, folder)
    in_blocks = []
    routes = [route] if route else [API, EXPORT]
    if _has_table(inputs, "landed_files"):
        whole_files = read_landed_files(spark, folder, route)
    else:
        limit = int(
            spark.conf.get(WHOLE_FILE_BYTES_SETTING, str(DEFAULT_WHOLE_FILE_BYTES))
        )
        files = _read_raw_csv_files(inputs).where(col("route").isin(routes))
        whole_files = landed.as_single_part_files(files.where(col("n_bytes") <= limit))
        large_files = _to_large_file_metadata(files.where(col("n_bytes") > limit))
        if not large_files.isEmpty():
            in_blocks.append(
                (large_files, partial(_read_line_blocks, inputs.folder, limit))
            )
    if uploads and API in routes and _has_table(inputs, "bulk_files"):
        in_blocks.append(
            (_read_uploaded_files(inputs), partial(_read_uploaded_blocks, inputs))
        )
    return Landing(whole_files, in_blocks)


def read_landed_files(
    spark: SparkSession, folder: str, route: str | None = None
) -> DataFrame:
    """Read the single-part files of one or both routes, one row each with the text in ``body``."""
    files = landed.as_single_part_files(
        _read_table_or_fallback(
            _read_raw_csv_files, InputTables(spark, folder), "landed_files"
        )
    )
    return files.where(col("route") == route) if route else files


def read_structure_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed structure documents, one row each with the text in ``body``."""
    return _read_table_or_fallback(
        _read_raw_xml_files, InputTables(spark, folder), "structure_docs"
    )


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _has_table(inputs: InputTables, name: str) -> bool:
    return folders.exists(inputs.spark, inputs.path(name))


def _read_table_or_fallback(
    read_fallback: Callable[[InputTables], DataFrame], inputs: InputTables, name: str
) -> DataFrame:
    if not _has_table(inputs, name):
        return read_fallback(inputs)
    df = folders.scan_text_table(
        inputs.spark, lambda session: InputTables(session, inputs.folder).table(name)
    )
    return repartition_for_parsing(df, df.columns[0])


def _read_uploaded_files(inputs: InputTables) -> DataFrame:
    return inputs.table("bulk_files").withColumns(
        {
            "file": col("file_id"),
            "route": lit(API),
            "origin": lit(landed.BULK),
            "landed_at": col("pulled_at"),
            "http_status": lit(None).cast("int"),
        }
    )


def _read_uploaded_blocks(inputs: InputTables, files: DataFrame) -> DataFrame:
    # This lower bound is pushed down so the scan can skip the blocks of previously loaded files.
    min_file_id = lit(files.agg(F.min("file_id")).first()[0])
    blocks = inputs.table("bulk_blocks").where(col("file_id") >= min_file_id)
    blocks = blocks.withColumnRenamed("file_id", "file").withColumn("n_skipped", lit(0))
    return repartition_for_parsing(blocks, "file", "block_no")


def _to_large_file_metadata(files: DataFrame) -> DataFrame:
    return files.drop("body").withColumns(
        {
            "file": col("source_uri"),
            "origin": lit(landed.LANDED),
            "n_blocks": lit(None).cast("int"),
        }
    )


def _read_line_blocks(folder: str, limit: int, files: DataFrame) -> DataFrame:
    """Read the exact text of the given files over ``limit`` bytes in splits, without a shuffle."""
    spark = files.sparkSession
    block_bytes = int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))
    line_length_limit = (
        max(landed.get_max_record_bytes(spark), DEFAULT_WHOLE_FILE_BYTES)
        + len("\r\n")
        + 1
    )

    def read_lines(session: SparkSession) -> DataFrame:
        scan_df = session.read.option(_SKIP_LINES_FROM, line_length_limit).text(
            folder, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
        )
        return scan_df.where(col("_metadata.file_size") > limit).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("line"),
        )

    lines = folders.scan_small_files(spark, read_lines)
    blocks = join_lines(push_down_key_filter(lines, files, "file"), block_bytes)
    blocks = materialize(
        lookup_join(blocks, files.select("file"), ["file"], "left_semi")
    )
    content_blocks = blocks.drop("n_read").withColumn("n_skipped", lit(0))
    return content_blocks.unionByName(_build_trailing_blocks(files, blocks))


def _build_trailing_blocks(files: DataFrame, blocks: DataFrame) -> DataFrame:
    """Build a final block per file, inferring what the reader omitted from the unread byte count.

    Spark's line reader drops the BOM and oversized lines, and does not report a trailing newline.
    """
    bytes_read_df = blocks.groupBy("file").agg(F.sum("n_read").alias("n_read"))
    unread_bytes = col("n_bytes") - coalesce("n_read", lit(0))
    bom_bytes = len(_BYTE_ORDER_MARK.encode())
    return files.join(bytes_read_df, "file", "left").select(
        "file",
        col("n_bytes").alias("block_no"),
        when(unread_bytes.isin(0, bom_bytes), "\n").otherwise("").alias("body"),
        when(unread_bytes > bom_bytes, unread_bytes + 1)
        .otherwise(0)
        .alias("n_skipped"),
    )


def _read_raw_csv_files(inputs: InputTables) -> DataFrame:
    route, dataset, feed, timestamp, attempt = (
        _extract_path_part(_CSV_PATH, group) for group in range(1, 6)
    )
    matches_layout = route.isin(API, EXPORT) & dataset.isin(
        [ds.name for ds in DATASETS]
    )
    files = _read_text_files(inputs.spark, inputs.folder, "*.csv")
    return files.where(matches_layout).select(
        coalesce(attempt.try_cast("bigint"), lit(0)).alias("file_id"),
        route.alias("route"),
        dataset.alias("dataset"),
        feed.alias("feed"),
        col("uri").alias("source_uri"),
        coalesce(parse_pull_stamp(timestamp), "modified_at").alias("pulled_at"),
        col("modified_at").alias("landed_at"),
        lit(None).cast("int").alias("http_status"),
        lit("text/csv").alias("content_type"),
        "n_bytes",
        "body",
    )


def _read_raw_xml_files(inputs: InputTables) -> DataFrame:
    order, dataflow = (_extract_path_part(_XML_PATH, group) for group in (1, 2))
    fallback_doc_id = shiftrightunsigned(xxhash64(dataflow), 2) + 2**62
    return _read_text_files(inputs.spark, f"{inputs.folder}/structure", "*.xml").select(
        coalesce(order.try_cast("bigint"), fallback_doc_id).alias("doc_id"),
        dataflow.alias("dataflow"),
        col("modified_at").alias("fetched_at"),
        "body",
    )


def _extract_path_part(pattern: str, group: int) -> Column:
    return regexp_extract("uri", pattern, group)


def _read_text_files(spark: SparkSession, folder: str, name_pattern: str) -> DataFrame:
    """Return (uri, modified_at, n_bytes, body) per matching file, decoding the body as UTF-8."""
    text = make_valid_utf8(col("content").cast("string"))
    text_without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)

    def read_files(session: SparkSession) -> DataFrame:
        scan_df = session.read.format("binaryFile").load(
            folder, pathGlobFilter=name_pattern, recursiveFileLookup=True
        )
        return scan_df.select(
            col("_metadata.file_path").alias("uri"),
            col("modificationTime").alias("modified_at"),
            col("length").alias("n_bytes"),
            text_without_bom.alias("body"),
        )

    non_empty_files = folders.scan_small_files(spark, read_files)

    # The scan skips zero-byte files, but they must be reported. Recover them from its file listing,
    # which formats URIs without a host differently.
    listed_files = folders.list_scanned_files(non_empty_files).select(
        regexp_replace("uri", ":///", ":/").alias("uri")
    )
    empty_files = listed_files.join(
        non_empty_files.select("uri"), "uri", "left_anti"
    ).withColumns(
        {"modified_at": timestamp_seconds(lit(0)), "n_bytes": lit(0), "body": lit("")}
    )
    return non_empty_files.unionByName(empty_files)
