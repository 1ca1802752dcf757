"""The archive of API pulls, partitioned by dataset and pull stamp."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit

from scrapledger.datasets import API_FIELDS
from scrapledger.functions.times import pull_stamp, utc_timestamp_literal
from scrapledger.operators.joins import lookup_join
from scrapledger.operators.landed import (
    FILE_KEY,
    parse_api_records,
    repartition_texts,
    get_latest_files,
)
from scrapledger.sources import catalog, folders
from scrapledger.sources.inputs import text_schema
from scrapledger.sources.tables import GroupedTable

PULL_KEY = ("dataset", "pull_stamp")

_PARTITION_COLUMNS = (*PULL_KEY, "copy")
_MANIFEST_COLUMNS = (*FILE_KEY, "pull_stamp", "copy")
_FILE_SCHEMA = (
    "route string, feed string, pulled_at timestamp, file_id bigint, origin string"
)
_RECORD_SCHEMA = f"{text_schema(API_FIELDS.values())}, extra_fields map<string, string>, source_uri string"
_SCHEMA = f"{_FILE_SCHEMA}, {_RECORD_SCHEMA}, {text_schema(_PARTITION_COLUMNS)}"


class PullArchive:
    """Archive of the records that ``operators.landed.parse_api_records`` reads from valid API files.

    The archive is append-only. A load writes a new ``copy`` partition under each pull it has files
    for, then commits those files to the manifest (``index``). Readers see a file's records only in
    the copy that the manifest references, so an interrupted load has no visible effect, and other
    files and entries are never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.pulls_path = f"{path}/pulls"
        manifest_schema = (
            f"{_FILE_SCHEMA}, {text_schema(_PARTITION_COLUMNS)}, n_rows bigint"
        )
        self.index = GroupedTable(spark, f"{path}/index", FILE_KEY, manifest_schema)

    def store(
        self,
        texts_df: DataFrame,
        good_files_df: DataFrame,
        n_records: int | None = None,
    ) -> None:
        """Archive the records in ``texts_df``, superseding earlier records of the same files.

        ``good_files_df`` holds each valid file's key and ``n_rows``, so header-only files are
        recorded too. ``n_records`` is the sum of ``n_rows``, if already known.
        """
        partition_values = {
            "pull_stamp": pull_stamp(col("pulled_at")),
            "copy": lit(uuid.uuid4().hex),
        }
        texts_df = repartition_texts(
            texts_df, good_files_df, "dataset", "pulled_at", n_records=n_records
        )
        records_df = parse_api_records(texts_df).withColumns(partition_values)
        records_df.write.partitionBy(*_PARTITION_COLUMNS).mode("append").parquet(
            self.pulls_path
        )
        self.index.replace_groups(
            good_files_df.withColumns(partition_values).select(
                *_MANIFEST_COLUMNS, "n_rows"
            )
        )

    def read(self, of_files: DataFrame | None = None) -> DataFrame:
        """Read the whole archive, or all records of the pulls that contain any of ``of_files``."""
        manifest_df = self.index.read()
        if of_files is not None:
            pulls_df = of_files.withColumn("pull_stamp", pull_stamp(col("pulled_at")))
            manifest_df = manifest_df.join(
                pulls_df.select(*PULL_KEY).distinct(), list(PULL_KEY), "left_semi"
            )
        return self._records_of(manifest_df)

    def read_pull(self, dataset: str, stamp: str) -> DataFrame:
        """Read the records of a single pull."""
        matches_pull = (col("dataset") == dataset) & (col("pull_stamp") == stamp)
        manifest_df = self.index.read().where(matches_pull)
        if manifest_df.isEmpty():
            raise FileNotFoundError(f"the archive has no pull {stamp} of {dataset}")
        return self._records_of(manifest_df)

    def read_as_of(self, as_of: datetime) -> DataFrame:
        """Read the records of each feed's latest file pulled at or before ``as_of``."""
        manifest_df = self.index.read().where(
            col("pulled_at") <= utc_timestamp_literal(as_of)
        )
        return self._records_of(
            manifest_df.join(get_latest_files(manifest_df), list(FILE_KEY), "left_semi")
        )

    def publish(self, name: str) -> None:
        """Register the archive in the catalog, with partition pruning by dataset and pull stamp.

        Call this again to register the partitions of newly archived pulls.
        """
        copies_table = f"{name}_copies"
        location = folders.qualify_path(self.spark, self.pulls_path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {copies_table} ({_SCHEMA}) USING parquet "
            f"PARTITIONED BY ({', '.join(_PARTITION_COLUMNS)}) LOCATION {catalog.quote_literal(location)}"
        )
        self.spark.sql(
            f"ALTER TABLE {copies_table} SET LOCATION {catalog.quote_literal(location)}"
        )
        self.spark.catalog.recoverPartitions(copies_table)
        join_condition = " AND ".join(
            f"records.{column} = entries.{column}" for column in _MANIFEST_COLUMNS
        )
        join_sql = f"{copies_table} AS records SEMI JOIN ({self.index.as_sql()}) AS entries ON {join_condition}"
        catalog.publish_view(
            self.spark, name, f"SELECT * EXCEPT (copy) FROM {join_sql}"
        )

    def _records_of(self, manifest_df: DataFrame) -> DataFrame:
        """Read the records of the given manifest entries, listing only their partitions.

        Collecting the partition paths is safe: Spark must hold their larger file listing anyway.
        """
        manifest_df = manifest_df.where(col("n_rows") > 0).select(*_MANIFEST_COLUMNS)
        path_column = concat_ws(
            "/", *[concat(lit(f"{name}="), name) for name in _PARTITION_COLUMNS]
        )
        partition_paths = [
            path for (path,) in manifest_df.select(path_column).distinct().collect()
        ]
        reader = self.spark.read.schema(_SCHEMA)
        if partition_paths:
            reader = reader.option("basePath", self.pulls_path)
        records_df = reader.parquet(
            *[f"{self.pulls_path}/{path}" for path in partition_paths]
        )
        # With one row per file, the manifest fits in task memory; a hash join avoids sorting records.
        committed_df = lookup_join(
            records_df,
            manifest_df,
            _MANIFEST_COLUMNS,
            "left_semi",
            strategy="shuffle_hash",
        )
        return committed_df.select(*records_df.columns).drop("copy")
