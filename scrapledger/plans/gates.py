"""Data quality gates that log check findings as warnings or fail the job."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from scrapledger.datasets import DATASETS, Dataset
from scrapledger.errors import DataQualityError
from scrapledger.operators import guards, quality, silver
from scrapledger.operators.frames import union_tables
from scrapledger.session import observe

log = logging.getLogger(__name__)

Writer = Callable[[DataFrame], object]


def report_problems(problems: Sequence[str], strict: bool) -> None:
    """Log each problem and, in strict mode, raise ``DataQualityError`` if there are any."""
    for problem in problems:
        log.warning(problem)
    if strict and problems:
        raise DataQualityError("; ".join(problems))


def check_periods(bronze: DataFrame, dataset: Dataset, strict: bool = False) -> int:
    """Count and report rows excluded from Silver because they lack a valid year or an area."""
    n_rows = bronze.where(~silver.has_area_and_year()).count()
    if n_rows:
        report_problems([_format_rejected_rows(dataset.name, n_rows)], strict)
    return n_rows


def check_rejects(rejects: DataFrame, writer: Writer, strict: bool = False) -> None:
    """Write the rejected rows and apply the :func:`check_periods` check in the same pass."""
    lacks_area_or_year = ~silver.has_area_and_year()
    metrics = {
        dataset: count_if(lacks_area_or_year & (col("dataset") == dataset.name))
        for dataset in DATASETS
    }
    _, counts = observe(rejects, writer, metrics)
    report_problems(
        sorted(
            _format_rejected_rows(dataset.name, n_rows)
            for dataset, n_rows in counts.items()
            if n_rows
        ),
        strict,
    )


def check_stages(stages: DataFrame, strict: bool = True) -> None:
    """Report failed reconciliation stages."""
    failed = (
        stages.where(~col("stage_passed"))
        .select("dataset", "stage")
        .distinct()
        .collect()
    )
    report_problems(
        [f"{dataset}: stage '{stage}' failed" for dataset, stage in sorted(failed)],
        strict,
    )


def check_labels(codes: DataFrame, strict: bool = False) -> int:
    """Count and report the codes that have more than one label."""
    n_codes = silver.find_ambiguous_codes(codes).count()
    if n_codes:
        report_problems([f"{n_codes} codes have more than one label"], strict)
    return n_codes


def compute_key_counts(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Return one row of key uniqueness counts for each named table and its key."""
    counts = {
        name: quality.key_uniqueness(df, key) for name, (df, key) in tables.items()
    }
    return union_tables(counts, "table_name")


def check_unique(key_counts: DataFrame, strict: bool = True) -> list[str]:
    """Report tables with duplicate keys per :func:`compute_key_counts` and return their names."""
    violations = key_counts.where(~col("is_unique")).collect()
    report_problems(
        [
            _format_duplicate_keys(row.table_name, row.n_rows, row.n_keys)
            for row in violations
        ],
        strict,
    )
    return sorted(row.table_name for row in violations)


def check_lookups(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]], strict: bool = True
) -> None:
    """Report duplicate keys like :func:`check_unique`, in a single pass over all lookup tables."""
    keys = union_tables(
        {name: df.select(*key) for name, (df, key) in tables.items()}, "table_name"
    )
    rows_per_key = {
        name: when(col("table_name") == name, col("count")) for name in tables
    }
    metrics = {
        (name, agg): agg(n)
        for name, n in rows_per_key.items()
        for agg in (F.sum, count)
    }
    _, counts = observe(keys.groupBy(*keys.columns).count(), _write_noop, metrics)
    totals = [(name, counts[name, F.sum] or 0, counts[name, count]) for name in tables]
    report_problems(
        [
            _format_duplicate_keys(name, n, n_keys)
            for name, n, n_keys in totals
            if n > n_keys
        ],
        strict,
    )


def check_guards(
    findings: DataFrame, strict: bool = True, writer: Writer | None = None
) -> int:
    """Count load findings per check during the write, report them and return the error count.

    Warnings never fail the job.
    """
    metrics = {
        check: count_if(col("check_name") == check) for check in guards.SEVERITIES
    }
    _, counts = observe(findings, writer or _write_noop, metrics)
    violations = [
        (guards.SEVERITIES[check], check, n) for check, n in counts.items() if n
    ]

    def format_problems(severity: str) -> list[str]:
        return [
            f"{level}: {n} x {check}"
            for level, check, n in violations
            if level == severity
        ]

    report_problems(format_problems(guards.WARNING), strict=False)
    report_problems(format_problems(guards.ERROR), strict)
    return sum(n for level, _, n in violations if level == guards.ERROR)


def _write_noop(rows: DataFrame) -> None:
    rows.write.format("noop").mode("append").save()


def _format_duplicate_keys(table_name: str, n_rows: int, n_keys: int) -> str:
    return f"{table_name}: {n_rows} rows for {n_keys} keys"


def _format_rejected_rows(dataset: str, n_rows: int) -> str:
    return f"{dataset}: {n_rows} rows have a bad period or no area"
