"""Streaming job that casts and labels pulled observations for Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, struct, to_json, unhex, unix_micros

from scrapledger.datasets import TOTALS
from scrapledger.functions.times import utc_day
from scrapledger.operators import silver
from scrapledger.session import cached
from scrapledger.sources.tables import Table
from scrapledger.streaming.job import StreamJob


class SilverStream(StreamJob):
    """Appends deduplicated totals rows to Silver and quarantines rows without an area or year.

    Duplicates can arrive at any time, so a watermark could not safely evict streaming state. The
    digests of previously seen rows are stored in a table instead. A duplicate has the same pull
    date as the original, so a batch reads only the row groups containing its pull dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        countries: DataFrame,
        code_lists: DataFrame,
    ):
        super().__init__(spark, folder)
        self.countries = countries
        self.codes = silver.code_reference(code_lists)
        self.observations = Table(spark, f"{self.folder}/observations")
        self.rejected = Table(spark, f"{self.folder}/rejected")
        self.seen = Table(spark, f"{self.folder}/seen", "pull_day date, digest binary")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append new rows to Silver or the rejected table, then record their digests."""
        if self.seen.has_batch(batch_id):
            return
        with cached(self._unseen(batch_df.drop("loaded_at"))) as deduplicated:
            new_rows = deduplicated.drop("pull_day", "digest")
            silver_rows = silver.silver_table(
                new_rows, TOTALS, self.countries, self.codes, keep=["pulled_at"]
            )
            self.observations.append(silver_rows, batch_id)
            self.rejected.append(new_rows.where(~silver.has_area_and_year()), batch_id)
            digests = deduplicated.select("pull_day", "digest").sortWithinPartitions(
                "pull_day"
            )
            self.seen.append(digests, batch_id)

    def result(self) -> DataFrame:
        """Return the Silver rows for all pulls processed so far."""
        return self.observations.read()

    def _unseen(self, batch_df: DataFrame) -> DataFrame:
        """The distinct rows that no earlier batch had, with their ``pull_day`` and ``digest``."""
        pull_day = utc_day(col("pulled_at"))
        payload = struct(
            *batch_df.drop("pulled_at").columns, unix_micros("pulled_at").alias("at")
        )
        dedup_keys = {
            "pull_day": pull_day,
            "digest": unhex(sha2(to_json(payload), 256)),
        }
        batch_days = [day for (day,) in batch_df.select(pull_day).distinct().collect()]
        seen_digests = self.seen.read().where(col("pull_day").isin(batch_days))
        return (
            batch_df.distinct()
            .withColumns(dedup_keys)
            .join(seen_digests, list(dedup_keys), "left_anti")
        )
