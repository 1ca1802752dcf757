"""Build all dashboard tables from a single read of the extract."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from scrapledger.operators import reports
from scrapledger.operators.frames import union_tables
from scrapledger.operators.reports import Years
from scrapledger.policy import DEFAULT_POLICY, Policy
from scrapledger.session import cached, run_concurrently
from scrapledger.sources.extract import CsvExtract
from scrapledger.sources.warehouse import Warehouse


def refresh_dashboard(
    extract_folder: str,
    warehouse: Warehouse,
    years: Years = None,
    map_years: Years = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Overwrite the eleven panel tables and return the row count and year range of each.

    If ``years`` is omitted, each panel uses its default. ``map_years`` overrides it for the map.
    """
    reports.require_years(years)
    reports.require_years(map_years)
    panels: dict[str, Callable[[DataFrame], DataFrame]] = {
        "available_periods": reports.available_periods,
        "period_slice": partial(reports.period_slice, years=years),
        "compliance_summary": partial(reports.compliance_summary, years=years),
        "reporting_entities": partial(reports.reporting_entities, years=years),
        "rate_ranking": partial(reports.rate_ranking, years=years, policy=policy),
        "period_comparison": partial(reports.period_comparison, years=years),
        "latest_period_slice": partial(
            reports.latest_period_slice, years=map_years or years
        ),
        "aggregate_trend": partial(reports.aggregate_trend, policy=policy),
        "latest_aggregate": reports.latest_aggregate,
        "documented_report": reports.documented_report,
        "undiagnosed_report": reports.undiagnosed_report,
    }

    def write_panel(name: str, gold: DataFrame) -> DataFrame:
        return warehouse.panel(name).replace(panels[name](gold))

    with cached(CsvExtract(warehouse.spark, extract_folder).read()) as extract:
        # Materialize the cache first so the concurrent panel jobs do not each parse the CSV.
        extract.count()
        panel_dfs = run_concurrently(
            warehouse.spark, [partial(write_panel, name, extract) for name in panels]
        )

    return union_tables(
        dict(zip(panels, map(_summarize_panel, panel_dfs), strict=True)), "panel"
    )


def _summarize_panel(panel: DataFrame) -> DataFrame:
    return panel.agg(
        count("*").alias("n_rows"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
