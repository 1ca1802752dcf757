"""Streaming job that maintains an alerts table of undiagnosed anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from scrapledger.operators import gold
from scrapledger.plans.incremental import merge_pull_batch
from scrapledger.policy import DEFAULT_POLICY, RATES, UNDIAGNOSED, Policy
from scrapledger.sources.tables import GroupedTable
from scrapledger.streaming.job import StreamJob


class AlertStream(StreamJob):
    """Raises, updates and clears an area's alerts whenever its latest pull changes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        countries: DataFrame,
        notes: DataFrame,
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(spark, folder)
        self.countries = countries
        self.notes = notes
        self.policy = policy
        self.current_pulls = GroupedTable(
            spark, f"{self.folder}/current_pulls", ["geo"]
        )
        self.alerts = GroupedTable(spark, f"{self.folder}/alerts", ["geo"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Reapply the Gold anomaly rules to the changed areas and overwrite their alerts."""
        changed_pulls = merge_pull_batch(self.current_pulls, batch_df, batch_id)
        screened = gold.screen_anomalies(
            changed_pulls.dropna(subset="year"), self.policy
        )
        classified = gold.classify_anomalies(
            gold.with_countries_and_notes(screened, self.countries, self.notes)
        )
        reason = when(col("over_ceiling"), "ceiling").otherwise("swing")
        alerts = classified.where(col("anomaly_type") == UNDIAGNOSED).select(
            "geo", "year", "pulled_at", *RATES, reason.alias("reason")
        )
        self.alerts.replace_groups(alerts, batch_id, groups=changed_pulls)

    def result(self) -> DataFrame:
        """Return the active alerts, based on the latest pulls."""
        return self.alerts.read()
