"""Reconcile each dataset's API load against its manual export."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from scrapledger.datasets import API, DATASETS, EXPORT, Dataset
from scrapledger.operators import reconcile
from scrapledger.operators.frames import union_tables
from scrapledger.operators.reconcile import STAGES
from scrapledger.plans import gates
from scrapledger.session import materialize, scratch_space, stored
from scrapledger.sources.warehouse import Warehouse


class BronzeLoads(NamedTuple):
    """The export and API Bronze tables for one dataset."""

    export: DataFrame
    api: DataFrame


def union_comparison_rows(
    loads: Mapping[Dataset, BronzeLoads],
    stages: Sequence[str] = STAGES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Union the comparison rows of all datasets, tagged with a ``dataset`` column."""
    comparisons = {
        dataset.name: reconcile.build_comparison_rows(
            *loads[dataset], dataset.key, by, stages
        )
        for dataset in loads
    }
    return union_tables(comparisons, "dataset")


def build_stage_report(
    loads: Mapping[Dataset, BronzeLoads], stop_on_duplicates: bool = False
) -> DataFrame:
    """Return the counts for the 'keys', 'real' and 'control' stages.

    The keys are shuffled once and written to a table that each stage scans. Duplicate keys are
    reported before any values are compared; with ``stop_on_duplicates``, finding any skips the
    remaining stages. Only the report is retained in the shared folder.
    """
    comparison_df = union_comparison_rows(loads)
    summary_context = reconcile.summarize_keys_by_series(comparison_df, ["dataset"])
    with summary_context as key_summary, scratch_space(
        comparison_df.sparkSession
    ) as run_outside_scratch:
        keys = stored(key_summary, "keys")
        report = materialize(reconcile.build_uniqueness_stage(keys))
        duplicates = sorted(report.where("measure like '%repeats' and n > 0").collect())
        gates.report_problems(
            [f"{row.dataset}: {row.n} {row.measure}" for row in duplicates],
            strict=False,
        )
        if not (duplicates and stop_on_duplicates):
            report = report.union(
                reconcile.build_comparison_stages(comparison_df, keys)
            )
        return run_outside_scratch(materialize, report).coalesce(1)


def reconcile_loads(
    loads: Mapping[Dataset, BronzeLoads], strict: bool = False
) -> DataFrame:
    """Return one result per dataset, logging any failures and raising on them in strict mode."""
    results = reconcile.summarize_stages(build_stage_report(loads))
    gates.report_problems(get_failure_reasons(results), strict)
    return results


def reconcile_warehouse(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Reconcile the stored loads, then write and return the :func:`build_stage_report` result.

    In strict mode a duplicate key stops the job before any values are compared.
    """
    tables = warehouse.bronze
    loads = {
        dataset: BronzeLoads(
            tables[EXPORT, dataset].read(), tables[API, dataset].read()
        )
        for dataset in DATASETS
    }
    return warehouse.audit("reconciliation").replace(build_stage_report(loads, strict))


def get_failure_reasons(results: DataFrame) -> list[str]:
    """Return the failure messages for each dataset, or an empty list if all passed."""
    reasons = []
    for row in sorted(results.collect()):
        failure_conditions = {
            "the export repeats a key": not row.export_unique,
            "the API load repeats a key": not row.api_unique,
            f"the loads have {row.real_total} differences": row.real_total > 0,
            "the negative control found nothing, so the comparison is void": row.control_total
            == 0,
        }
        reasons += [
            f"{row.dataset}: {reason}"
            for reason, failed in failure_conditions.items()
            if failed
        ]
    return reasons
