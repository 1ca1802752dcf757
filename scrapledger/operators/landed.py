"""Validate landed CSV files and parse the valid ones into rows.

Each file is one row with its text in ``body``. It is validated and split within that row, so no
records are shuffled and a bad file cannot affect other files. A file too large for one row arrives
as several rows from ``operators.blocks``, each a standalone CSV text, and uses the same functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    array_size,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    get,
    length,
    lit,
    map_from_entries,
    nullif,
    octet_length,
    pmod,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from scrapledger.datasets import API, API_FIELDS, DATASETS, EXPORT, Dataset
from scrapledger.functions import csv_text
from scrapledger.functions.arrays import array_except_keep_duplicates, has_repeats
from scrapledger.functions.text import is_whitespace
from scrapledger.operators.frames import get_rows_per_task, with_pushdown_barrier

FEED_KEY = ("route", "dataset", "feed")
FILE_KEY = (*FEED_KEY, "pulled_at", "file_id", "origin")
# A file can be redelivered with the same file key.
LANDING_KEY = (*FILE_KEY, "landed_at")

# File origin: landed whole or uploaded in blocks. Each origin assigns file IDs independently.
LANDED, BULK = "landed", "bulk"

GOOD = "good"
FETCH_FAILED = "fetch_failed"
BLANK = "blank"
MALFORMED = "malformed"
STATUSES = (GOOD, FETCH_FAILED, BLANK, MALFORMED)

# Length of the response preview in the audit, in characters.
PREVIEW_CHARS = 400

# A record must fit in one row. A file with a longer record is malformed regardless of how it is
# read; in practice only an unbalanced quote or unsupported line endings produce such a record.
MAX_RECORD_BYTES_SETTING = "spark.scrapledger.maxRecordBytes"
DEFAULT_MAX_RECORD_BYTES = 256 * 1024 * 1024

# Texts of at least this size are worth writing separately from the rest of their feed or pull.
_LARGE_TEXT_BYTES = 512 * 1024
# A text is never split across tasks, so each task needs headroom for several times the average load.
_MAX_FAIR_SHARES = 4
# Small files are assigned by hash, which only balances well with many buckets per task.
_BUCKETS_PER_SHARE = 16
# The fractional parts of its multiples are evenly distributed, which spreads any number of parts.
_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2


def get_max_record_bytes(spark: SparkSession) -> int:
    """Return the session's size limit for one CSV record, excluding the line ending."""
    return int(spark.conf.get(MAX_RECORD_BYTES_SETTING, str(DEFAULT_MAX_RECORD_BYTES)))


def delivery_error() -> Column:
    """Return 'fetch_failed' or 'blank' for a file with nothing to parse, otherwise null."""
    body = col("body")
    is_failed = body.isNull() | (col("http_status") >= 400)
    return when(is_failed, FETCH_FAILED).when(is_whitespace(body), BLANK)


def as_single_part_files(df: DataFrame) -> DataFrame:
    """Mark each whole-file row as ``part`` 0 and add its ``origin`` and delivery ``fault``."""
    return df.withColumns(
        {"origin": lit(LANDED), "fault": delivery_error(), "part": lit(0)}
    )


def get_file_status(files: DataFrame) -> DataFrame:
    """Return one row per file with its source, landing time, status, row count and header."""
    is_good = col("status") == GOOD
    return _validate_files(files).select(
        *FILE_KEY,
        "source_uri",
        "landed_at",
        "status",
        when(is_good, _n_data_records()).alias("n_rows"),
        when(is_good | _is_valid_response(), col("header")).alias("header"),
    )


def combine_part_statuses(status: DataFrame) -> DataFrame:
    """Aggregate per-part :func:`get_file_status` rows by file; any bad part fails the file."""
    part_status = col("status")
    error_status = F.max(when(part_status != GOOD, part_status))
    return status.groupBy(*FILE_KEY, "source_uri", "landed_at").agg(
        coalesce(error_status, lit(GOOD)).alias("status"),
        when(error_status.isNull(), F.sum("n_rows")).alias("n_rows"),
        F.max("header").alias("header"),
    )


def filter_new_files(files: DataFrame, processed: DataFrame) -> DataFrame:
    """Return files that are new or redelivered since an earlier :func:`get_file_status` result.

    A failed upload does not count as processed, because its missing block may have arrived since.
    """
    is_final = (col("status") != FETCH_FAILED) | (col("origin") != BULK)
    return files.join(processed.where(is_final), list(LANDING_KEY), "left_anti")


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the key of each feed's latest file, by ``pulled_at``, ``file_id``, then bulk first."""
    sort_key = struct(
        "pulled_at", "file_id", (col("origin") == BULK).alias("is_bulk"), "origin"
    )
    feeds = files.groupBy(*FEED_KEY).agg(F.max(sort_key).alias("newest"))
    return feeds.select(*FEED_KEY, "newest.*").drop("is_bulk")


def get_latest_good_files(status: DataFrame) -> DataFrame:
    """Apply :func:`get_latest_files` to the good files in a :func:`get_file_status` result."""
    return get_latest_files(status.where(col("status") == GOOD))


def mark_current(files: DataFrame, among: DataFrame) -> DataFrame:
    """Add ``is_current``: whether a file is its feed's latest good file in the log ``among``."""
    current = get_latest_good_files(among).withColumn("is_current", lit(True))
    return files.join(current, list(FILE_KEY), "left").fillna({"is_current": False})


def build_run_report(status: DataFrame) -> DataFrame:
    """Count rows and files by status per run and dataset. A run passes if all files are good."""
    counts = status.groupBy("route", "pulled_at", "dataset").agg(
        count("*").alias("n_files"),
        *[count_if(col("status") == name).alias(f"n_{name}") for name in STATUSES],
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
    )
    all_good = bool_and(col("n_good") == col("n_files"))
    return counts.withColumn(
        "run_passed", all_good.over(Window.partitionBy("route", "pulled_at"))
    )


def feed_freshness(status: DataFrame) -> DataFrame:
    """Report the source pull of each feed's Bronze rows and the number of bad files since then.

    A bad file leaves the earlier rows in place, so a feed can go stale without any row changing.
    """
    is_good = col("status") == GOOD
    pulled_at = col("pulled_at")
    pulls = status.groupBy(*FEED_KEY, pulled_at).agg(
        bool_or(is_good).alias("has_good"), count("*").alias("n_files")
    )
    current = F.max(when(col("has_good"), pulled_at)).over(
        Window.partitionBy(*FEED_KEY)
    )
    is_later = coalesce(pulled_at > col("current_pulled_at"), lit(True))
    return (
        pulls.withColumn("current_pulled_at", current)
        .groupBy(*FEED_KEY, "current_pulled_at")
        .agg(
            F.max(pulled_at).alias("last_pulled_at"),
            F.sum(when(is_later, col("n_files")).otherwise(0)).alias("n_bad_since"),
            bool_or(is_later).alias("is_stale"),
        )
    )


def payload_audit(files: DataFrame) -> DataFrame:
    """Profile every response, keeping its length and a preview even if it is not CSV."""
    body = col("body")
    return _split(files).select(
        "file_id",
        "http_status",
        "content_type",
        length(body).cast("bigint").alias("body_chars"),
        substring(body, 1, PREVIEW_CHARS).alias("body_prefix"),
        (body.isNull() | is_whitespace(body)).alias("is_blank"),
        when(_is_valid_response(), col("header")).alias("header"),
        when(_is_valid_response(), _n_data_records()).alias("n_data_rows"),
    )


def get_file_headers(files: DataFrame) -> DataFrame:
    """Return each file's key and ``header`` without validating the rest of the file."""
    header = csv_text.split_fields(csv_text.first_record(col("body")))
    return files.select(
        *LANDING_KEY, when(_is_valid_response(), header).alias("header")
    )


def header_drift(headers: DataFrame) -> DataFrame:
    """Compare each API file's header with the expected export and API headers."""
    header = col("header")
    expected = col("expected")
    baselines = create_map(
        lit(EXPORT),
        _dataset_attribute(lambda dataset: dataset.export_header),
        lit(API),
        _dataset_attribute(lambda dataset: dataset.api_header),
    )
    return (
        headers.where((col("route") == API) & header.isNotNull())
        .select(*LANDING_KEY, header, explode(baselines).alias("baseline", "expected"))
        .select(
            *LANDING_KEY,
            "baseline",
            (header == expected).alias("header_matches"),
            array_except_keep_duplicates(expected, header).alias("missing"),
            array_except_keep_duplicates(header, expected).alias("extra"),
        )
    )


def repartition_texts(
    texts: DataFrame, files: DataFrame, *group_cols: str, n_records: int | None = None
) -> DataFrame:
    """Repartition CSV texts so that each task can write the records it parses.

    Small texts in the same group are co-located and produce one output file. Large texts are
    spread across all tasks to avoid skew when one feed or pull makes up most of a load.

    Each task sorts the records it writes, and they are much larger than their compressed text. A
    load above the per-task row limit is therefore partitioned by the ``n_rows`` of its ``files``.
    A large file gets its own bucket, and small files share their group's bucket. The buckets are
    assigned cumulative row offsets and split into equal ranges, so a larger load gets more tasks
    rather than larger ones. ``n_records`` is the sum of ``n_rows``, if already known.
    """
    if n_records is None:
        n_records = files.agg(F.sum("n_rows")).first()[0] or 0
    row_limit = get_rows_per_task(texts)
    cores = texts.sparkSession.sparkContext.defaultParallelism
    if n_records <= row_limit:
        bucket = when(
            octet_length("body") >= _LARGE_TEXT_BYTES, xxhash64(*FILE_KEY, "part")
        )
        return (
            texts.withColumn("lot", bucket)
            .hint("rebalance", *group_cols, "lot")
            .drop("lot")
        )

    n_tasks = max(cores, math.ceil(n_records * _MAX_FAIR_SHARES / row_limit))
    rows_per_task = math.ceil(n_records / n_tasks)
    file_bucket = xxhash64(*FILE_KEY)
    group_bucket = pmod(xxhash64(*group_cols), n_tasks * _BUCKETS_PER_SHARE)
    bucket = when(
        col("n_rows") > rows_per_task / _BUCKETS_PER_SHARE, file_bucket
    ).otherwise(group_bucket)
    offsets = _compute_bucket_offsets(files, bucket, order=group_bucket)
    bucketed = texts
    for name, key in (("own", file_bucket), ("shared", group_bucket)):
        ranges = broadcast(offsets.toDF(name, f"{name}_start", f"{name}_size"))
        bucketed = bucketed.withColumn(name, key).join(ranges, name, "left")
    position = coalesce(
        col("own_start") + col("own_size") * (col("part") * _GOLDEN_RATIO % 1),
        col("shared_start") + pmod("own", "shared_size"),
    )
    return bucketed.repartitionById(
        n_tasks, (position / rows_per_task).cast("int")
    ).select(*texts.columns)


def parse_api_records(files: DataFrame) -> DataFrame:
    """Parse the data records of validated API files, mapping fields by each file's own header.

    Unrecognized fields are kept in the ``extra_fields`` map.
    """
    header = col("header")
    indexed_header = transform(
        header, lambda name, i: struct(name.alias("name"), i.alias("at"))
    )
    unknown_fields = F.filter(
        indexed_header, lambda field: ~field["name"].isin(list(API_FIELDS))
    )
    known_indices = array(
        *[array_position(header, name).cast("int") - 1 for name in API_FIELDS]
    )
    indexed_files = _split(files).withColumns(
        {"known": known_indices, "unknown": unknown_fields}
    )

    extras = transform(
        "unknown", lambda field: struct(field["name"], _field(field["at"]))
    )
    return _parse_data_records(indexed_files).select(
        *FILE_KEY,
        *[
            _field(col("known")[i]).alias(name)
            for i, name in enumerate(API_FIELDS.values())
        ],
        when(size("unknown") > 0, map_from_entries(extras)).alias("extra_fields"),
        "source_uri",
    )


def parse_export_records(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse the data records of a dataset's validated export files, mapping fields by position."""
    fields = [
        _field(lit(i)).alias(name) for i, name in enumerate(dataset.export_columns)
    ]
    return _parse_data_records(_split(files)).select(*FILE_KEY, *fields, "source_uri")


def _compute_bucket_offsets(
    files: DataFrame, bucket: Column, order: Column
) -> DataFrame:
    """Return each bucket's ID, starting offset and record count as ``(lot, start, size)``.

    The buckets are collected to the driver, since there are at most a few dozen per task.
    """
    totals = (
        files.where("n_rows > 0")
        .groupBy(bucket)
        .agg(F.sum("n_rows"), F.min(order).alias("order"))
    )
    bucket_ids, sizes, _ = zip(
        *sorted(totals.collect(), key=lambda row: (row.order, row)), strict=True
    )
    starts = list(accumulate(sizes[:-1], initial=0))
    offsets = pa.table({"lot": bucket_ids, "start": starts, "size": sizes})
    return files.sparkSession.createDataFrame(offsets)


def _validate_files(files: DataFrame) -> DataFrame:
    """Add each file's ``records``, ``header`` and ``status``."""
    body = col("body")
    header = col("header")
    is_api = col("route") == API
    declared_width = _dataset_attribute(lambda dataset: len(dataset.export_columns))
    expected_width = when(is_api, size(header)).otherwise(declared_width)
    invalid_widths = array_remove(
        transform(_records_after_header(), csv_text.count_fields), expected_width
    )
    longest_record_bytes = array_max(transform("records", octet_length))
    is_well_formed = (
        csv_text.has_sound_quoting(body)
        & ~(is_api & has_repeats(header))
        & (size(invalid_widths) == 0)
        & (longest_record_bytes <= get_max_record_bytes(files.sparkSession))
    )
    status = coalesce("fault", when(is_well_formed, GOOD).otherwise(MALFORMED))
    return with_pushdown_barrier(_split(files), "status", status)


def _split(files: DataFrame) -> DataFrame:
    """Add each file's ``records`` and ``header``."""
    files = with_pushdown_barrier(files, "records", csv_text.split_records(col("body")))
    return files.withColumn("header", csv_text.split_fields(get("records", 0)))


def _parse_data_records(files: DataFrame) -> DataFrame:
    records = files.withColumn("record", explode(_records_after_header()))
    return records.withColumn("fields", csv_text.split_fields(col("record")))


def _records_after_header() -> Column:
    return F.slice("records", 2, array_size("records"))


def _n_data_records() -> Column:
    return (array_size("records") - 1).cast("bigint")


def _field(index: Column) -> Column:
    return nullif(get("fields", index), lit(""))


def _is_valid_response() -> Column:
    """Check for a non-blank body with HTTP status 200 or null, whose first record is the header."""
    return col("fault").isNull() & (coalesce("http_status", lit(200)) == 200)


def _dataset_attribute(getter: Callable[[Dataset], object]) -> Column:
    name = col("dataset")
    return coalesce(
        *[when(name == dataset.name, lit(getter(dataset))) for dataset in DATASETS]
    )
