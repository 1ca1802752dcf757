"""File and directory utilities for any filesystem Spark is configured to access."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}
_TEXT_TABLE_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or [] if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including its filesystem scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    # Spark's readers skip names that start with an underscore.
    _, temp_path = _resolve(spark, f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another job has written {path}")


def remove(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a directory. Use only on directories this application created."""
    fs, hadoop_path = _resolve(spark, own_folder)
    fs.delete(hadoop_path, True)


def scan_small_files(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Build a scan with ``read``, partitioned by data size rather than file count.

    Spark's default open cost of 4 MB per file yields one task per 32 small files, and each task
    adds driver overhead. An open cost set by the caller takes precedence.
    """
    return _scan_with_settings(spark, read, _SMALL_FILE_SETTINGS)


def scan_text_table(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Build a scan with ``read``, using splits whose decompressed text fits in task memory.

    CSV text compresses about 16x in Parquet, so a default-sized split expands to 2 GB, all of which
    a task holds while shuffling it to many partitions. A split size set by the caller takes
    precedence, and a split cannot be smaller than a row group.
    """
    return _scan_with_settings(spark, read, _TEXT_TABLE_SETTINGS)


def list_scanned_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of a scan, including zero-byte files.

    Reuses Spark's existing file listing. It is distributed to tasks the same way as for the scan
    itself, without being embedded in a query plan or transferred to Python.
    """
    spark = scan_df.sparkSession
    wrap_array = _java_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray
    to_java_list = _java_class(spark, "scala.jdk.javaapi.CollectionConverters").asJava
    uris = spark._jsc.parallelize(
        to_java_list(wrap_array(scan_df._jdf.inputFiles()))
    ).rdd()
    encoder = _java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def _scan_with_settings(
    spark: SparkSession,
    read: Callable[[SparkSession], DataFrame],
    defaults: Mapping[str, str],
) -> DataFrame:
    """Build a scan with ``read``, applying config defaults that do not affect other queries.

    A scan keeps the config of the session that created it, so it is built in a copy of the session.
    """
    scan_session = spark.newSession()
    settings = {**defaults, **spark.conf.getAll}
    for name, value in settings.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(name, value)
    scan_df = read(scan_session)
    # A union inherits the session of its left side, which binds the result to the caller's session.
    columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in scan_df.schema
    ]
    return spark.range(1).select(*columns).limit(0).union(scan_df)


def _resolve(spark: SparkSession, path: str):
    # PySpark has no public filesystem API, so use Hadoop's, which shares the session's credentials.
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
