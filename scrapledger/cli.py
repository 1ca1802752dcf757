"""Load, refine, reconcile and report yearly statistics on scrapped vehicles.

Each command is one Spark job. It ends with status 1 if its input fails the job's checks.
"""

from __future__ import annotations

import inspect
import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from scrapledger.datasets import API, EXPORT, TOTALS
from scrapledger.errors import DataQualityError
from scrapledger.plans import (
    audit,
    bronze,
    dashboard,
    gates,
    gold,
    incremental,
    reconcile,
    recurring,
    refresh,
    retention,
    silver,
)
from scrapledger.policy import Policy
from scrapledger.queries.catalog import all_queries
from scrapledger.session import build_session, changed_settings
from scrapledger.sources import landing, presets
from scrapledger.sources.inputs import read_table
from scrapledger.sources.warehouse import ARCHIVE_VIEW, Warehouse
from scrapledger.streaming.alerts import AlertStream
from scrapledger.streaming.bronze import BronzeStream
from scrapledger.streaming.job import read_input_stream
from scrapledger.streaming.monitor import LoadMonitor
from scrapledger.streaming.reconcile import ReconcileStream
from scrapledger.streaming.silver import SilverStream

log = logging.getLogger(__name__)

# A row of a landing table holds a whole file, so the usual batch of 4,096 could take gigabytes.
_INGEST_SPARK_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "128"}


def ingest_api(spark: SparkSession, args: Namespace) -> None:
    """Archive the landed API files and load them, with the code lists, into Bronze."""
    _raise_if_failed(
        bronze.ingest_api(args.landing, Warehouse(spark, args.root), args.loaded_at)
    )


def ingest_pulls(spark: SparkSession, args: Namespace) -> None:
    """Archive the API files, whole or in blocks, and load them into Bronze without code lists."""
    _raise_if_failed(
        bronze.ingest_pulls(args.landing, Warehouse(spark, args.root), args.loaded_at)
    )


def keep_ingesting(spark: SparkSession, args: Namespace) -> None:
    """Load new API files at intervals, keeping one copy of each table and a log of the runs."""
    warehouse = Warehouse(spark, args.root)
    for run_no in count(1):
        report = recurring.run_ingest(args.landing, warehouse, datetime.now(UTC))
        if run_no == args.runs:
            return _raise_if_failed(report)
        time.sleep(args.pause)


def load_exports(spark: SparkSession, args: Namespace) -> None:
    """Load the landed manual exports into Bronze."""
    _raise_if_failed(
        bronze.load_exports(args.landing, Warehouse(spark, args.root), args.loaded_at)
    )


def load_code_lists(spark: SparkSession, args: Namespace) -> None:
    """Load the code lists of the landed structure documents into Bronze."""
    docs = landing.read_structure_docs(spark, args.landing)
    errors = bronze.load_code_lists(
        docs, Warehouse(spark, args.root), args.loaded_at, args.strict
    )
    _raise_if_failed(bronze.LoadReport({}, errors))


def build_silver(spark: SparkSession, args: Namespace) -> None:
    """Check Bronze, store the countries and the quarantine, and show the size of Silver."""
    warehouse = Warehouse(spark, args.root)
    silver.build_silver(warehouse, _load_countries(spark, args), args.strict)
    silver.silver_inventory(warehouse).show()


def build_gold(spark: SparkSession, args: Namespace) -> None:
    """Refine the stored Bronze through Silver into Gold."""
    refresh.refine(
        Warehouse(spark, args.root),
        *_load_lookups(spark, args),
        _build_policy(args),
        args.strict,
    )


def publish_extract(spark: SparkSession, args: Namespace) -> None:
    """Write the stored Gold as an ordered CSV extract."""
    warehouse = Warehouse(spark, args.root)
    gold.publish_extract(warehouse.gold.read(), args.extract or warehouse.extract.path)


def refresh_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Store the eleven dashboard tables from the extract."""
    warehouse = Warehouse(spark, args.root)
    extract = args.extract or warehouse.extract.path
    dashboard.refresh_dashboard(
        extract, warehouse, args.years, policy=_build_policy(args)
    ).show()


def full_refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the whole path from the landed files to the extract."""
    warehouse = Warehouse(spark, args.root)
    lookups = _load_lookups(spark, args)
    report = refresh.full_refresh(
        args.landing, warehouse, args.loaded_at, *lookups, _build_policy(args)
    )
    _raise_if_failed(report)


def rebuild_gold(spark: SparkSession, args: Namespace) -> None:
    """Replace Gold and the extract from the stored Bronze, countries and notes."""
    refresh.rebuild_gold(Warehouse(spark, args.root), _build_policy(args))


def restore(spark: SparkSession, args: Namespace) -> None:
    """Roll Bronze, Gold and the extract back to the pulls of a moment, from the archive."""
    refresh.restore(
        Warehouse(spark, args.root), args.moment, args.loaded_at, _build_policy(args)
    )


def reconcile_loads(spark: SparkSession, args: Namespace) -> None:
    """Check that the stored API load of each dataset equals its stored export."""
    stages = reconcile.reconcile_warehouse(Warehouse(spark, args.root), args.strict)
    stages.orderBy("dataset", "stage", "measure").show(stages.count())
    gates.check_stages(stages)


def audit_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Check that a finished warehouse's Silver and Gold are fit for release."""
    audit.audit_warehouse(Warehouse(spark, args.root), strict=True).show()


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a statement on Silver, Gold and the archive, and show its first rows or store all."""
    warehouse = Warehouse(spark, args.root)
    silver.register_views(warehouse)
    if ARCHIVE_VIEW in args.statement.lower():
        warehouse.archive.publish(warehouse.name_of(ARCHIVE_VIEW))
    _show_or_write(spark.sql(args.statement), args)


def merge_pulls(spark: SparkSession, args: Namespace) -> None:
    """Merge each area's newest pull into the stored totals."""
    warehouse = Warehouse(spark, args.root)
    if not warehouse.merged_totals.exists():
        incremental.seed_merged_totals(warehouse, warehouse.bronze[API, TOTALS].read())
    incremental.merge_pulls(warehouse, read_table(spark, args.pulls, "totals_pulls"))


def refresh_gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the stored Gold rows of the areas that have been pulled again."""
    warehouse = Warehouse(spark, args.root)
    pulls = read_table(spark, args.pulls, "totals_pulls")
    incremental.refresh_gold(
        warehouse, pulls, *_load_lookups(spark, args), policy=_build_policy(args)
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    warehouse = Warehouse(spark, args.root)
    place = (spark, f"{warehouse.root}/streams/{args.job}")
    countries, notes = _load_lookups(spark, args)
    jobs = {
        "bronze": lambda: BronzeStream(*place),
        "silver": lambda: SilverStream(*place, countries, warehouse.code_lists.read()),
        "alerts": lambda: AlertStream(*place, countries, notes, _build_policy(args)),
        "monitor": lambda: LoadMonitor(*place),
        "reconcile": lambda: ReconcileStream(
            *place, warehouse.bronze[EXPORT, TOTALS].read()
        ),
    }
    job = jobs[args.job]()
    arrivals = read_input_stream(
        spark, args.inbox, job.input_table, args.files_per_batch
    )
    job.start(arrivals, args.every).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one query on a folder of input tables, and show its first rows or store them all."""
    _show_or_write(all_queries()[args.name](spark, args.data_dir), args)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite each table that many loads have added to as one version."""
    for table in Warehouse(spark, args.root).stored_tables():
        table.compact()


def list_superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of a warehouse that hold no current row, and can be removed."""
    for table in Warehouse(spark, args.root).stored_tables():
        for path in retention.superseded(table):
            print(path)


def build_parser() -> ArgumentParser:
    """The parser for all commands."""
    limits = {
        f"--{limit.name.replace('_', '-')}": {"type": float, "default": limit.default}
        for limit in fields(Policy)
    }
    arguments = {
        "landing": {"help": "landing folder"},
        "root": {"help": "output root that holds the stored tables"},
        "statement": {"help": "SQL, such as 'SELECT * FROM silver_totals'"},
        "pulls": {"help": "Parquet table of pulled totals"},
        "job": {"choices": ("bronze", "silver", "alerts", "monitor", "reconcile")},
        "inbox": {"help": "folder in which Parquet files arrive"},
        "name": {
            "choices": all_queries(),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "moment": {
            "type": datetime.fromisoformat,
            "help": "pull time, in ISO form and UTC",
        },
        "data_dir": {"help": "folder of input tables"},
        "--loaded-at": {
            "type": datetime.fromisoformat,
            "default": datetime.now(UTC),
            "help": "load time to record, in ISO form and UTC (default: now)",
        },
        "--strict": {
            "action": "store_true",
            "help": "refuse faulty input instead of reporting it",
        },
        "--countries": {
            "help": "Parquet table of countries (default: the European ones)"
        },
        "--notes": {
            "help": "Parquet table of anomaly notes (default: the European ones)"
        },
        "--extract": {
            "help": "folder of the CSV extract (default: under the output root)"
        },
        "--years": {
            "type": int,
            "nargs": "+",
            "help": "years to show (default: per panel)",
        },
        "--pause": {
            "type": float,
            "default": 3600,
            "help": "seconds between runs (default: 3600)",
        },
        "--runs": {"type": int, "help": "end after this many runs (default: never)"},
        "--every": {"help": "keep running at this interval, such as '5 minutes'"},
        "--files-per-batch": {"type": int, "help": "most files in one batch"},
        "--output": {"help": "new folder for the result as Parquet"},
        **limits,
    }
    parser = ArgumentParser(prog="scrapledger", description=__doc__)
    commands = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add(run: Callable[[SparkSession, Namespace], None], *names: str) -> None:
        title = run.__name__.replace("_", "-")
        summary = inspect.getdoc(run)
        command = commands.add_parser(title, help=summary, description=summary)
        command.set_defaults(run=run)
        for name in names:
            command.add_argument(name, **arguments[name])

    judging = ("--countries", "--notes", *limits)
    add(ingest_api, "landing", "root", "--loaded-at")
    add(ingest_pulls, "landing", "root", "--loaded-at")
    add(keep_ingesting, "landing", "root", "--pause", "--runs")
    add(load_exports, "landing", "root", "--loaded-at")
    add(load_code_lists, "landing", "root", "--loaded-at", "--strict")
    add(build_silver, "root", "--countries", "--strict")
    add(build_gold, "root", "--strict", *judging)
    add(publish_extract, "root", "--extract")
    add(refresh_dashboard, "root", "--extract", "--years", *limits)
    add(full_refresh, "landing", "root", "--loaded-at", *judging)
    add(rebuild_gold, "root", *limits)
    add(restore, "root", "moment", "--loaded-at", *limits)
    add(reconcile_loads, "root", "--strict")
    add(audit_warehouse, "root")
    add(sql, "root", "statement", "--output")
    add(merge_pulls, "pulls", "root")
    add(refresh_gold, "pulls", "root", *judging)
    add(stream, "job", "inbox", "root", "--every", "--files-per-batch", *judging)
    add(query, "name", "data_dir", "--output")
    add(compact, "root")
    add(list_superseded, "root")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("scrapledger").setLevel(logging.INFO)
    spark = build_session(f"scrapledger {args.command}")
    try:
        with changed_settings(spark, _INGEST_SPARK_CONF if "landing" in args else {}):
            args.run(spark, args)
    except DataQualityError as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0


def _show_or_write(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _raise_if_failed(report: bronze.LoadReport) -> None:
    log.info("%s", report)
    if not report.passed:
        raise DataQualityError("some input was rejected; the audit tables name it")


def _load_countries(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.countries:
        return read_table(spark, args.countries, "countries")
    return presets.european_countries(spark)


def _load_lookups(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    if args.notes:
        return _load_countries(spark, args), read_table(
            spark, args.notes, "anomaly_notes"
        )
    return _load_countries(spark, args), presets.documented_anomalies(spark)


def _build_policy(args: Namespace) -> Policy:
    return Policy(**{limit.name: getattr(args, limit.name) for limit in fields(Policy)})
