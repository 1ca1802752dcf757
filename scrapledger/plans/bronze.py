"""Ingest landing files into Bronze.

Each file is a full snapshot of its feed, so Bronze holds the latest valid file per feed. A log of
all processed files identifies that file, even after the landing folder has been emptied. The log
also serves as the checkpoint: only unlogged files are read, and the log is updated last, so an
interrupted load can safely be rerun. Each load writes rows only for its new files.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from scrapledger import __version__
from scrapledger.datasets import API, DATASETS, EXPORT, Dataset
from scrapledger.functions.numbers import null_safe_hash
from scrapledger.functions.times import utc_timestamp_literal
from scrapledger.operators import codelists, guards, landed, lineage
from scrapledger.operators.frames import get_rows_per_task
from scrapledger.operators.joins import lookup_join, total_bytes
from scrapledger.operators.landed import FILE_KEY, GOOD, LANDING_KEY, STATUSES
from scrapledger.plans import gates
from scrapledger.session import materialize, observe, run_concurrently, scratch_space
from scrapledger.sources.landing import Landing, read_landing, read_structure_docs
from scrapledger.sources.structure_xml import parse_structures
from scrapledger.sources.tables import Table
from scrapledger.sources.warehouse import Warehouse


class FileChanges(NamedTuple):
    """Counts of new files, invalid files and replaced feeds for one dataset."""

    n_new_files: int
    n_bad_files: int
    n_feeds_replaced: int


@dataclass(frozen=True)
class LoadReport:
    """Summary of one load; individual findings are in the warehouse's audit tables.

    ``files_by_status`` counts all landing files, including previously processed ones, so a rerun
    cannot mask an invalid file. ``changes`` holds per-dataset counts for this load only.
    """

    files_by_status: dict[str, int]
    structure_errors: int = 0
    changes: dict[Dataset, FileChanges] = field(
        default_factory=dict, compare=False, repr=False
    )

    @property
    def passed(self) -> bool:
        """Whether all files were valid and the structure documents had no errors."""
        return set(self.files_by_status) <= {GOOD} and self.structure_errors == 0


class ValidatedFiles:
    """Landing files, validated once and compared against the file log.

    ``status`` holds the files not yet logged, ``good`` the valid ones, ``current`` the keys and
    ``n_rows`` of the latest file per feed, and ``texts`` the CSV contents of the valid files with
    an ``is_current`` flag. ``changes``, ``files_by_status``, ``n_records`` (valid files only) and
    the per-dataset ``n_current_records`` are collected as observed metrics.
    """

    def __init__(self, landing: Landing, file_log: DataFrame | None = None):
        texts, status = (
            landing if file_log is None else landing.unseen(file_log)
        ).texts_and_status()
        if file_log is not None:
            status = status.join(file_log, [*LANDING_KEY, "status"], "left_anti")

        in_dataset = {dataset: col("dataset") == dataset.name for dataset in DATASETS}
        status_metrics = {
            (dataset, name): count_if(in_dataset[dataset] & (col("status") == name))
            for dataset in DATASETS
            for name in STATUSES
        }
        self.status, n_files = observe(status, materialize, status_metrics)
        self.good = self.status.where(col("status") == GOOD)

        history = self.status if file_log is None else self.status.unionByName(file_log)
        flagged = landed.mark_current(
            self.good.select(*FILE_KEY, "n_rows"), among=history
        )
        metrics = {
            dataset: count_if(in_dataset[dataset] & col("is_current"))
            for dataset in DATASETS
        }
        for dataset in DATASETS:
            should_load = in_dataset[dataset] & col("is_current")
            metrics[dataset, "records"] = F.sum(when(should_load, col("n_rows")))
        metrics |= {
            "records": F.sum("n_rows"),
            "bytes": total_bytes(flagged.drop("n_rows")),
        }
        flagged, metrics = observe(flagged, materialize, metrics)
        self.n_records = metrics["records"] or 0
        self.n_current_records = {
            dataset: metrics[dataset, "records"] or 0 for dataset in DATASETS
        }
        self.current = flagged.where("is_current")
        # File keys are far smaller than file contents, so hash the keys to avoid sorting contents.
        # Tasks still hold the contents they later repartition, so scale tasks by record count.
        n_tasks = math.ceil(self.n_records / get_rows_per_task(texts))
        self.texts = lookup_join(
            texts,
            flagged.drop("n_rows"),
            FILE_KEY,
            "inner",
            metrics["bytes"],
            "shuffle_hash",
            n_tasks,
        )

        self.changes, self.files_by_status = {}, Counter()
        for dataset in DATASETS:
            status_counts = Counter({name: n_files[dataset, name] for name in STATUSES})
            n_invalid = status_counts.total() - status_counts[GOOD]
            self.changes[dataset] = FileChanges(
                status_counts.total(), n_invalid, metrics[dataset]
            )
            self.files_by_status += status_counts


def ingest_api(
    landing_folder: str,
    warehouse: Warehouse,
    loaded_at: datetime,
    uploads: bool = True,
    landed_before: datetime | None = None,
) -> LoadReport:
    """Run :func:`ingest_pulls` and load the code lists concurrently.

    An invalid file or document does not block other loads, but the run is reported as failed.
    """
    docs = read_structure_docs(warehouse.spark, landing_folder)
    loads = [
        partial(
            ingest_pulls, landing_folder, warehouse, loaded_at, uploads, landed_before
        ),
        partial(load_code_lists, docs, warehouse, loaded_at),
    ]
    report, structure_errors = run_concurrently(warehouse.spark, loads)
    return replace(report, structure_errors=structure_errors)


def ingest_pulls(
    landing_folder: str,
    warehouse: Warehouse,
    loaded_at: datetime,
    uploads: bool = True,
    landed_before: datetime | None = None,
) -> LoadReport:
    """Validate, archive and load new API files of any size, and report header drift.

    ``uploads=False`` excludes files that were uploaded in blocks. Files that landed at or after
    ``landed_before`` are deferred to a later load.
    """
    landing = read_landing(warehouse.spark, landing_folder, API, uploads)
    if landed_before is not None:
        landing = landing.where(col("landed_at") < utc_timestamp_literal(landed_before))
    with scratch_space(warehouse.spark):
        return _load(landing, warehouse, API, loaded_at)


def load_exports(
    export_folder: str, warehouse: Warehouse, loaded_at: datetime
) -> LoadReport:
    """Load manual export files of any size into their own Bronze tables."""
    landing = read_landing(warehouse.spark, export_folder, EXPORT)
    with scratch_space(warehouse.spark):
        return _load(landing, warehouse, EXPORT, loaded_at)


def load_code_lists(
    docs: DataFrame, warehouse: Warehouse, loaded_at: datetime, strict: bool = False
) -> int:
    """Overwrite the code-list table from structure documents and return the error count.

    An empty result never overwrites the table. In strict mode any error aborts the load.

    All documents are read and hashed. If the checksum matches that of the stored lists and
    findings, parsing is skipped: the stored findings are reported and ``loaded_at`` is refreshed.
    """
    code_lists = warehouse.code_lists
    findings_table = warehouse.audit("structure_findings")
    fingerprint_table = warehouse.audit("structure_receipt")
    checksum_aggs = _checksum_aggregates()

    def build_fingerprint(digest: Iterable[object]) -> str:
        parts = (
            __version__,
            code_lists.pointer().number,
            findings_table.pointer().number,
            *digest,
        )
        return " ".join(map(str, parts))

    def parse(df: DataFrame) -> DataFrame:
        return materialize(parse_structures(df))

    with scratch_space(warehouse.spark):
        digest = (
            docs.agg(*checksum_aggs).first() if fingerprint_table.exists() else None
        )
        if digest and fingerprint_table.read().first().receipt == build_fingerprint(
            digest
        ):
            codes, findings, has_rows = code_lists.read(), findings_table.read(), True
        else:
            structures, observed = observe(docs, parse, dict(enumerate(checksum_aggs)))
            digest = observed.values()
            codes = codelists.build_codelist_table(structures)
            codes, metrics = observe(codes, materialize, {"n_rows": count("*")})
            findings, has_rows = (
                guards.structure_findings(structures, codes),
                metrics["n_rows"] > 0,
            )
        n_errors = gates.check_guards(findings, strict, findings_table.replace)
        if has_rows:
            code_lists.replace(
                codes.withColumn("loaded_at", utc_timestamp_literal(loaded_at))
            )
            fingerprint_table.replace(
                warehouse.spark.sql("SELECT ? AS receipt", [build_fingerprint(digest)])
            )
    return n_errors


def backfill_lineage(
    df: DataFrame, table: Table, source_uri: str, loaded_at: datetime
) -> DataFrame:
    """Fill missing lineage in ``df`` and overwrite ``table``, which may also be its source."""
    return table.replace(lineage.fill_missing_lineage(df, source_uri, loaded_at))


def to_bronze_rows(records: DataFrame, loaded_at: datetime) -> DataFrame:
    """Convert new or archived records for one route and dataset to the Bronze schema."""
    df = records.drop("route", "dataset", "pull_stamp")
    return df.withColumn("loaded_at", utc_timestamp_literal(loaded_at))


def _checksum_aggregates() -> list[Column]:
    """Return aggregates for the document count and two hash sums over document ID and body."""
    hash_sums = [
        F.sum(null_safe_hash(["doc_id", "body"], seed).cast("decimal(38)"))
        for seed in (1, 2)
    ]
    return [count("*"), *hash_sums]


def _load(
    landing: Landing, warehouse: Warehouse, route: str, loaded_at: datetime
) -> LoadReport:
    file_log = warehouse.file_logs[route]
    is_initial_load = not file_log.exists()
    new_files = ValidatedFiles(landing, None if is_initial_load else file_log.read())

    def replace_feeds(dataset: Dataset) -> None:
        should_load = col("is_current") & (col("dataset") == dataset.name)
        table = warehouse.bronze[route, dataset]
        feeds = new_files.current.where(should_load)
        n_records = new_files.n_current_records[dataset]
        texts = landed.repartition_texts(
            new_files.texts.where(should_load), feeds, "feed", n_records=n_records
        )
        records = (
            landed.parse_api_records(texts)
            if route == API
            else landed.parse_export_records(texts, dataset)
        )
        table.replace_groups(
            to_bronze_rows(records, loaded_at), groups=feeds, gathered=True
        )

    changed = [
        dataset
        for dataset in DATASETS
        if is_initial_load or new_files.changes[dataset].n_feeds_replaced
    ]
    steps = [partial(replace_feeds, dataset) for dataset in changed]
    if route == API:
        steps += [
            lambda: warehouse.archive.store(
                new_files.texts, new_files.good, new_files.n_records
            ),
            lambda: warehouse.header_drift.replace_groups(
                landed.header_drift(new_files.status)
            ),
        ]
    if is_initial_load or new_files.files_by_status:
        run_concurrently(warehouse.spark, steps)
        file_log.replace_groups(new_files.status)

    counts = dict(new_files.files_by_status)
    if not is_initial_load:
        logged_files = file_log.read().join(
            landing.keys(), list(LANDING_KEY), "left_semi"
        )
        counts = dict(logged_files.groupBy("status").count().collect())
    problems = [
        f"{route}: {n} files are {name}" for name, n in counts.items() if name != GOOD
    ]
    gates.report_problems(sorted(problems), strict=False)
    return LoadReport(counts, changes=new_files.changes)
