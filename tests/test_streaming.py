"""Check that streaming output is independent of batching, arrival order and restarts.

All files and pulls, including the deliberately malformed ones, are synthetic test data.
"""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from scrapledger.queries import streams_sql
from scrapledger.sources.inputs import InputTables
from scrapledger.streaming.alerts import AlertStream
from scrapledger.streaming.bronze import BronzeStream
from scrapledger.streaming.job import read_input_stream, replay
from scrapledger.streaming.monitor import LoadMonitor
from scrapledger.streaming.reconcile import ReconcileStream
from scrapledger.streaming.silver import SilverStream
from tests.builders import (
    api_csv,
    make_arrow_table,
    make_df,
    landed_file,
    pulled,
    read_rows,
)
from tests.compare import assert_matches_sql, to_sorted_rows
from tests.faults import stopped_after_storing, stopped_while_writing


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a file to the input directory and reads the directory as a stream."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def add_input_file(table, rows):
        pq.write_table(
            make_arrow_table(table, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        return read_input_stream(spark, str(input_dir), table, files_per_batch=1)

    return add_input_file


@pytest.mark.parametrize(
    ("job_type", "static_tables", "last_table", "statement"),
    [
        (
            SilverStream,
            ["countries", "code_lists"],
            "rejected",
            streams_sql.STREAM_SILVER_TOTALS,
        ),
        (
            AlertStream,
            ["countries", "anomaly_notes"],
            "alerts",
            streams_sql.STREAM_ANOMALY_ALERTS,
        ),
        (LoadMonitor, [], "days", streams_sql.STREAM_LOAD_MONITOR),
        (ReconcileStream, ["totals_export"], "counts", streams_sql.STREAM_RECONCILE),
    ],
    ids=["silver", "alerts", "monitor", "reconcile"],
)
def test_out_of_order_stream_matches_batch_result_after_two_restarts(
    spark,
    tmp_path,
    awkward_data,
    deliver,
    job_type,
    static_tables,
    last_table,
    statement,
):
    def make_job():
        static_dfs = map(InputTables(spark, awkward_data).table, static_tables)
        return job_type(spark, str(tmp_path / "job"), *static_dfs)

    rows = read_rows(awkward_data, "totals_pulls")
    Random(5).shuffle(rows)
    for part in range(3):
        stream_df = deliver("totals_pulls", rows[part::3])
    with stopped_while_writing(f"job/{last_table}", skip=1):
        make_job().catch_up(stream_df)
    with stopped_after_storing(job_type):
        make_job().catch_up(stream_df)
    assert_matches_sql(make_job().catch_up(stream_df), statement, awkward_data)


def test_feed_is_replaced_only_by_newer_valid_file(spark, tmp_path, deliver):
    job = BronzeStream(spark, str(tmp_path / "job"))

    def make_file(file_id, feed, pull_day, body=None):
        return landed_file(file_id, body or api_csv(("AA", 2020, 1)), pull_day, feed)

    def ingest_files(*files):
        return to_sorted_rows(
            job.catch_up(deliver("landed_files", files)).select("feed", "file_id")
        )

    assert ingest_files(
        make_file(1, "a", 5), make_file(2, "b", 5), make_file(3, "c", 5)
    )[0] == ("a", 1)
    with stopped_while_writing("job/records"):
        ingest_files(
            make_file(4, "a", 5),
            make_file(5, "b", 6, 'x\n"open'),
            make_file(6, "c", 7, api_csv()),
        )
    assert ingest_files(make_file(7, "a", 4), make_file(8, "c", 6)) == [
        ("a", 4),
        ("b", 2),
    ]
    assert to_sorted_rows(job.file_log.read().groupBy("status").count()) == [
        ("good", 7),
        ("malformed", 1),
    ]


def test_stream_recovers_from_interrupted_compaction(spark, tmp_path, deliver):
    job = BronzeStream(spark, str(tmp_path / "job"))
    job.compact_every = 3
    for n in range(4):
        stream_df = deliver(
            "landed_files", [landed_file(n, api_csv(("AA", 2020, n)), on=n)]
        )
    with stopped_while_writing("job/records", skip=4):
        job.catch_up(stream_df)
    assert to_sorted_rows(job.catch_up(stream_df).select("obs_value")) == [("3",)]
    assert len(job.records.pointer().versions) == 2
    assert not Path(job.records.folder_of(1)).exists()


def test_alert_is_raised_updated_and_retracted(spark, tmp_path, deliver):
    lookups = make_df(spark, "countries"), make_df(spark, "anomaly_notes")
    job = AlertStream(spark, str(tmp_path / "job"), *lookups)

    def get_alerts_after(*rows):
        return to_sorted_rows(
            job.catch_up(deliver("totals_pulls", rows)).select("year", "reason")
        )

    assert get_alerts_after(pulled("AA", 2020, 90, on=1)) == []
    assert get_alerts_after(pulled("AA", 2019, 60, on=1, loaded=3)) == [(2020, "swing")]
    assert get_alerts_after(pulled("AA", 2020, 101, on=5)) == [(2020, "ceiling")]
    assert (
        get_alerts_after(
            pulled("AA", "no year", 1, on=6), pulled("AA", 2020, 101, on=4)
        )
        == []
    )


def test_silver_stream_deduplicates_rows_and_rejects_invalid_periods(
    spark, tmp_path, deliver
):
    lookups = make_df(spark, "countries"), make_df(spark, "code_lists")
    job = SilverStream(spark, str(tmp_path / "job"), *lookups)
    for loaded in (1, 900):
        rows = [
            pulled("AA", period, 5, on=1, loaded=loaded)
            for period in ("2020", "2020-Q1")
        ]
        job.catch_up(deliver("totals_pulls", rows))
    assert to_sorted_rows(job.result().select("year")) == [(2020,)]
    assert to_sorted_rows(job.rejected.read().select("time_period")) == [("2020-Q1",)]


def test_replay_runs_in_multiple_batches_with_rocksdb_state_store(
    spark, tmp_path, small_data
):
    pulls_df = InputTables(spark, small_data).table("totals_pulls")
    query = LoadMonitor(spark, str(tmp_path)).start(
        replay(pulls_df, "totals_pulls", "loaded_at")
    )
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
