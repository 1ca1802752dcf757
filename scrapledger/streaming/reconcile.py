"""Streaming reconciliation that measures each pull's drift from the verified export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrapledger.datasets import MEASURES, TOTALS
from scrapledger.operators.revisions import PULL_KEY, drift_from_export
from scrapledger.session import cached
from scrapledger.sources.tables import GroupedTable
from scrapledger.streaming.job import StreamJob


class ReconcileStream(StreamJob):
    """Maintains counts of new, unchanged and changed rows for each pull.

    The job stores a snapshot of the export, sorted by area. A batch reads only the Parquet pages
    containing its areas, and a restarted job compares against the same baseline.
    """

    def __init__(self, spark: SparkSession, folder: str, export: DataFrame):
        super().__init__(spark, folder)
        self.export = export.select(*TOTALS.key, *MEASURES)
        self.baseline = GroupedTable(spark, f"{self.folder}/baseline", ["geo"])
        self.counts = GroupedTable(spark, f"{self.folder}/counts", PULL_KEY)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the batch's drift counts to the running totals for each pull."""
        if not self.baseline.exists():
            self.baseline.replace(self.export.dropna(subset="geo"))
        with cached(self.baseline.read_groups(batch_df)) as export:
            counts = drift_from_export(batch_df, export)
            if self.counts.exists():
                sum_exprs = [
                    F.sum(name).alias(name) for name in counts.drop(*PULL_KEY).columns
                ]
                previous_counts = self.counts.read_groups(batch_df)
                counts = (
                    counts.unionByName(previous_counts)
                    .groupBy(*PULL_KEY)
                    .agg(*sum_exprs)
                )
            self.counts.replace_groups(counts, batch_id, groups=batch_df)

    def result(self) -> DataFrame:
        """Return the drift counts for all pulls processed so far."""
        return self.counts.read()
