"""Daily load metrics for incoming pulls."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros

from scrapledger.functions.text import is_year, number_of
from scrapledger.functions.times import utc_day
from scrapledger.operators.revisions import PULL_KEY
from scrapledger.sources.tables import GroupedTable
from scrapledger.streaming.job import StreamJob

# A row is late when it is loaded more than this long after it was pulled.
LATENESS_THRESHOLD = timedelta(hours=24)


class LoadMonitor(StreamJob):
    """Counts rows, pulls, late rows and unparseable rows per UTC pull date."""

    keeps_state = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.pulls = GroupedTable(spark, f"{self.folder}/pulls", ["pull_day"])
        self.days = GroupedTable(spark, f"{self.folder}/days", ["pull_day"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate per pull, since streaming cannot count distinct pulls per day exactly."""
        delay_micros = unix_micros("loaded_at") - unix_micros("pulled_at")
        return stream_df.groupBy(*PULL_KEY).agg(
            count("*").alias("n_rows"),
            count_if(
                delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1)
            ).alias("n_late"),
            count_if(~is_year("time_period")).alias("n_bad_period"),
            count_if(number_of("obs_value").isNull()).alias("n_no_number"),
            F.max("loaded_at").alias("last_loaded_at"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's per-pull metrics and recompute the totals for the affected days."""
        updated_pulls = pulls = batch_df.withColumn(
            "pull_day", utc_day(col("pulled_at"))
        )
        if self.pulls.exists():
            unchanged_pulls = self.pulls.read_groups(updated_pulls).join(
                updated_pulls, list(PULL_KEY), "left_anti"
            )
            pulls = updated_pulls.unionByName(unchanged_pulls)
        self.pulls.replace_groups(pulls, batch_id, groups=updated_pulls)
        pulls_by_day = self.pulls.read_batch(batch_id).groupBy("pull_day")
        daily_metrics = pulls_by_day.agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_pulls"),
            *[
                F.sum(name).alias(name)
                for name in ("n_late", "n_bad_period", "n_no_number")
            ],
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
        self.days.replace_groups(daily_metrics, batch_id, groups=updated_pulls)

    def result(self) -> DataFrame:
        """Return the metrics for all days processed so far."""
        return self.days.read()
