"""Streaming ingestion of landed API files into Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scrapledger.datasets import API
from scrapledger.operators import landed
from scrapledger.operators.frames import repartition_for_parsing
from scrapledger.operators.joins import lookup_join
from scrapledger.operators.landed import FILE_KEY
from scrapledger.session import cached
from scrapledger.sources.tables import GroupedTable, Table
from scrapledger.streaming.job import StreamJob

_FEED_KEY = ("dataset", "feed")


class BronzeStream(StreamJob):
    """Maintains the records of each feed's latest valid file and logs every file's status."""

    input_table = "landed_files"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.file_log = Table(spark, f"{self.folder}/files")
        self.current_files = GroupedTable(
            spark, f"{self.folder}/current_files", _FEED_KEY
        )
        self.records = GroupedTable(spark, f"{self.folder}/records", _FEED_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Filter the stream to API files."""
        return landed.as_single_part_files(stream_df.where(col("route") == API))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log the batch's files, then load any that are now their feed's latest valid file."""
        self.file_log.append(
            landed.get_file_status(repartition_for_parsing(batch_df, *FILE_KEY)),
            batch_id,
        )
        candidate_files = batch_files = self.file_log.read_batch(batch_id)
        if self.current_files.exists():
            candidate_files = batch_files.unionByName(
                self.current_files.read_groups(batch_files)
            )
        latest_files = batch_files.join(
            landed.get_latest_good_files(candidate_files), list(FILE_KEY), "left_semi"
        )
        with cached(latest_files):
            self.current_files.replace_groups(latest_files, batch_id)

        files = self.current_files.read_batch(batch_id)
        file_keys = files.select(*FILE_KEY)
        texts = landed.repartition_texts(
            lookup_join(batch_df, file_keys, FILE_KEY, "left_semi"), files, *_FEED_KEY
        )
        records = landed.parse_api_records(texts).drop("route")
        self.records.replace_groups(records, batch_id, groups=file_keys, gathered=True)

    def result(self) -> DataFrame:
        """Return the records of each feed's latest valid file."""
        return self.records.read()
