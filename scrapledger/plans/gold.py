"""Build Gold and publish its extract."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scrapledger.operators.gold import build_gold_table, build_yearly_panel
from scrapledger.plans import gates
from scrapledger.policy import DEFAULT_POLICY, Policy
from scrapledger.sources.extract import CsvExtract
from scrapledger.sources.warehouse import Warehouse


def build_gold(
    warehouse: Warehouse,
    silver_totals: DataFrame,
    countries: DataFrame,
    notes: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the notes, overwrite Gold from the Silver totals and return the stored Gold table.

    Duplicate keys in the notes or countries fail the job, as they would fan out the joins.
    """
    lookups = {
        "anomaly_notes": (notes, ["iso_code", "ref_year"]),
        "countries": (countries, ["geo"]),
    }
    gates.check_lookups(lookups)
    warehouse.anomaly_notes.replace(notes)
    return replace_gold(warehouse, silver_totals, countries, policy)


def replace_gold(
    warehouse: Warehouse, silver_totals: DataFrame, countries: DataFrame, policy: Policy
) -> DataFrame:
    """Overwrite Gold from the Silver totals and existing notes, and return the stored table."""
    notes = warehouse.anomaly_notes.read()
    return warehouse.gold.replace(
        build_gold_table(build_yearly_panel(silver_totals), countries, notes, policy)
    )


def publish_extract(gold: DataFrame, folder: str) -> DataFrame:
    """Overwrite the CSV extract in ``folder`` and read it back with the Gold schema."""
    return CsvExtract(gold.sparkSession, folder).replace(gold)
