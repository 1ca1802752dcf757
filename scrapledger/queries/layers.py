"""Lazily evaluated Silver and Gold DataFrames for a data directory, shared by the queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from scrapledger.datasets import DATASETS, TOTALS, Dataset
from scrapledger.operators import gold, silver
from scrapledger.operators.joins import lookup_join
from scrapledger.sources.inputs import InputTables

# Default load timestamp for rows written by queries.
DEFAULT_LOAD_TIME = datetime(2026, 4, 1, tzinfo=UTC)


class Layers(InputTables):
    """Provides a data directory's input tables and the DataFrames derived from them."""

    def api_tables(self) -> dict[Dataset, DataFrame]:
        """Return the Bronze API table for each dataset."""
        return {dataset: self.api(dataset) for dataset in DATASETS}

    def codes(self) -> DataFrame:
        """Return the distinct codes and labels."""
        return silver.code_reference(self.table("code_lists"))

    def typed(self, dataset: Dataset) -> DataFrame:
        """Return a dataset's typed observations."""
        return silver.typed_observations(self.api(dataset), dataset)

    def panel(self) -> DataFrame:
        """Return the Gold measures per area and year."""
        return gold.build_yearly_panel(self.typed(TOTALS))

    def named_panel(self) -> DataFrame:
        """Return Gold measures with country columns, for queries that do not need anomalies."""
        return gold.with_countries(self.panel(), self.table("countries"))

    def aggregate_panel(self) -> DataFrame:
        """Return :meth:`named_panel` for the few published aggregates, filtered before pivoting."""
        aggregates = gold.filter_aggregates(self.table("countries"))
        observations = lookup_join(
            self.typed(TOTALS), aggregates.select("geo"), ["geo"], "left_semi"
        )
        return gold.with_countries(gold.build_yearly_panel(observations), aggregates)

    def gold(self, totals: DataFrame | None = None) -> DataFrame:
        """Build Gold from ``totals``, defaulting to the data directory's Bronze totals."""
        observations = (
            self.typed(TOTALS)
            if totals is None
            else silver.typed_observations(totals, TOTALS)
        )
        countries = self.table("countries")
        notes = self.table("anomaly_notes")
        return gold.build_gold_table(
            gold.build_yearly_panel(observations), countries, notes
        )
