"""Tests for the queries on landed CSV files, using Python's CSV reader as the reference."""

import re
from collections import Counter, defaultdict
from datetime import UTC

import pytest

from scrapledger.datasets import API_FIELDS, DATASETS, EXPORT_FIELDS
from scrapledger.queries import gold_sql, ingest, streams
from tests import brute_force as plain
from tests.builders import LOAD_TIME, read_rows, write_tables
from tests.compare import assert_matches_sql, assert_same_rows

DATASETS_BY_NAME = {dataset.name: dataset for dataset in DATASETS}


@pytest.fixture
def files(data_dir):
    return read_rows(data_dir, "landed_files")


def current_api_records(files):
    current_files = plain.current_files(files, "api")
    return [
        (file, record)
        for file in current_files
        for record in plain.parse_named_records(file)
    ]


def count_data_rows(file):
    return (
        len(plain.parse_csv_records(file["body"])) - 1
        if plain.status_of(file) == "good"
        else None
    )


def test_file_load_status(spark, data_dir, files):
    current_files = plain.current_files(files, "api") + plain.current_files(
        files, "export"
    )
    expected = [
        (*map(file.get, ("file_id", "route", "dataset", "feed")), plain.status_of(file))
        + (count_data_rows(file), file in current_files)
        for file in files
    ]
    assert_same_rows(ingest.file_load_status(spark, data_dir), expected)


def test_ingest_run_report(spark, data_dir, files):
    groups, failed_runs = defaultdict(list), set()
    for file in files:
        groups[file["route"], file["pulled_at"], file["dataset"]].append(file)
        if plain.status_of(file) != "good":
            failed_runs.add((file["route"], file["pulled_at"]))
    expected = []
    for key, group in groups.items():
        statuses = Counter(map(plain.status_of, group))
        counts = [
            statuses[name] for name in ("good", "fetch_failed", "blank", "malformed")
        ]
        n_rows = sum(count_data_rows(file) or 0 for file in group)
        expected.append((*key, len(group), *counts, n_rows, key[:2] not in failed_runs))
    assert_same_rows(ingest.ingest_run_report(spark, data_dir), expected)


def test_feed_freshness(spark, data_dir, files):
    files_by_feed = defaultdict(list)
    for file in files:
        files_by_feed[file["route"], file["dataset"], file["feed"]].append(file)
    expected = []
    for key, feed_files in files_by_feed.items():
        pull_times = [file["pulled_at"] for file in feed_files]
        good_times = [
            file["pulled_at"] for file in feed_files if plain.status_of(file) == "good"
        ]
        n_bad_since = sum(
            not good_times or pulled_at > max(good_times) for pulled_at in pull_times
        )
        expected.append(
            (
                *key,
                max(good_times, default=None),
                max(pull_times),
                n_bad_since,
                n_bad_since > 0,
            )
        )
    assert_same_rows(ingest.feed_freshness(spark, data_dir), expected)


def test_payload_audit(spark, data_dir, files):
    expected = []
    for file in files:
        body = file["body"]
        records = plain.parse_records_for_audit(file)
        length_and_preview = (None, None) if body is None else (len(body), body[:400])
        header_and_count = (records[0], len(records) - 1) if records else (None, None)
        metadata = (file["file_id"], file["http_status"], file["content_type"])
        expected.append(
            (*metadata, *length_and_preview, plain.is_blank(body), *header_and_count)
        )
    assert_same_rows(ingest.payload_audit(spark, data_dir), expected)


def test_header_drift(spark, data_dir, files):
    expected = []
    for file in files:
        records = plain.parse_records_for_audit(file)
        dataset = DATASETS_BY_NAME[file["dataset"]]
        if file["route"] != "api" or not records:
            continue
        header = records[0]
        for baseline, expected_header in (
            ("export", dataset.export_header),
            ("api", dataset.api_header),
        ):
            missing = [name for name in expected_header if name not in header]
            extra = [name for name in header if name not in expected_header]
            drift = (header == expected_header, missing, extra)
            expected.append((file["file_id"], dataset.name, baseline, *drift))
    assert_same_rows(ingest.header_drift(spark, data_dir), expected)


def test_bronze_api_ingest(spark, data_dir, files):
    expected = [
        (
            file["dataset"],
            file["feed"],
            *map(record.get, API_FIELDS),
            file["source_uri"],
            LOAD_TIME,
        )
        for file, record in current_api_records(files)
    ]
    assert_same_rows(ingest.bronze_api_ingest(spark, data_dir), expected)


@pytest.fixture
def pulls(data_dir, files):
    """Return landed API files followed by bulk uploads. On a tie, the later entry is newer."""
    tables = (read_rows(data_dir, name) for name in ("bulk_files", "bulk_blocks"))
    uploads = plain.assemble_uploads(*tables)
    return [
        {**file, "origin": "landed"} for file in files if file["route"] == "api"
    ] + uploads


def test_bulk_pull_ingest(spark, data_dir, pulls):
    current_files = plain.current_files(pulls, "api")
    expected = []
    for file in pulls:
        status = plain.status_of(file)
        details = (None,) * 5
        if status == "good":
            header, expected_header = (
                plain.parse_csv_records(file["body"])[0],
                DATASETS_BY_NAME[file["dataset"]].api_header,
            )
            geos = [record.get("geo") for record in plain.parse_named_records(file)]
            missing = [name for name in expected_header if name not in header]
            extra = [name for name in header if name not in expected_header]
            details = (
                len(geos),
                len(set(geos) - {None}),
                header == expected_header,
                missing,
                extra,
            )
        metadata = map(file.get, ("origin", "file_id", "dataset", "feed"))
        expected.append((*metadata, status, *details, file in current_files))
    assert_same_rows(ingest.bulk_pull_ingest(spark, data_dir), expected)


def test_feed_overlap(spark, data_dir, pulls):
    values_by_key = defaultdict(lambda: defaultdict(list))
    for file, record in current_api_records(pulls):
        if record.get("geo") and re.fullmatch(
            "[0-9]{4}", record.get("TIME_PERIOD") or ""
        ):
            codes = map(record.get, ("freq", "wst_oper", "waste", "unit", "geo"))
            key = (file["dataset"], *codes, int(record["TIME_PERIOD"]))
            values_by_key[key][file["feed"]] += plain.parse_finite_decimal(
                record.get("OBS_VALUE")
            )
    expected = []
    for key, by_feed in values_by_key.items():
        values = {feed: max(by_feed[feed], default=None) for feed in sorted(by_feed)}
        non_null = {feed: value for feed, value in values.items() if value is not None}
        if len(set(values.values())) > 1:
            min_max = min(non_null.values()), max(non_null.values())
            expected.append(
                (
                    *key,
                    len(values),
                    list(values),
                    *min_max,
                    max(non_null, key=non_null.get),
                )
            )
    assert_same_rows(ingest.feed_overlap(spark, data_dir), expected)


def test_stream_bronze_ingest(spark, data_dir, files):
    expected = [
        (
            file["dataset"],
            file["feed"],
            file["file_id"],
            *map(record.get, list(API_FIELDS)[2:]),
        )
        for file, record in current_api_records(files)
    ]
    assert_same_rows(streams.stream_bronze_ingest(spark, data_dir), expected)


def test_bronze_export_load(spark, data_dir, files):
    expected = [
        (
            file["dataset"],
            file["feed"],
            *map(row.get, EXPORT_FIELDS),
            file["source_uri"],
            LOAD_TIME,
        )
        for file in plain.current_files(files, "export")
        for row in plain.parse_named_records(
            file, DATASETS_BY_NAME[file["dataset"]].export_header
        )
    ]
    assert_same_rows(ingest.bronze_export_load(spark, data_dir), expected)


def test_snapshot_archive(spark, data_dir, files):
    pulls = defaultdict(list)
    for file in plain.filter_good_files(files, "api"):
        timestamp = file["pulled_at"].astimezone(UTC).strftime("%Y%m%dt%H%M%S")
        for record in plain.parse_named_records(file):
            pulls[file["dataset"], timestamp, file["feed"]].append(
                (file["file_id"], record.get("geo"))
            )
    latest_by_feed = {
        (dataset, feed): timestamp for dataset, timestamp, feed in sorted(pulls)
    }
    expected = []
    for (dataset, timestamp, feed), rows in pulls.items():
        file_ids, geos = map(set, zip(*rows, strict=True))
        counts = (len(file_ids), len(rows), len(geos - {None}))
        expected.append(
            (
                dataset,
                timestamp,
                feed,
                *counts,
                timestamp == latest_by_feed[dataset, feed],
            )
        )
    assert_same_rows(ingest.snapshot_archive(spark, data_dir), expected)


def test_full_refresh_matches_gold_built_from_same_records(
    spark, data_dir, files, tmp_path
):
    totals = [
        {column: record.get(name) for name, column in API_FIELDS.items()}
        for file, record in current_api_records(files)
        if file["dataset"] == "totals" and record.get("geo")
    ]
    lookups = {
        name: read_rows(data_dir, name) for name in ("countries", "anomaly_notes")
    }
    reference_dir = write_tables(tmp_path, totals_api=totals, **lookups)
    assert_matches_sql(
        ingest.full_refresh(spark, data_dir), gold_sql.EXTRACT_PUBLISH, reference_dir
    )


def test_lineage_backfill(spark, data_dir):
    default_lineage = {
        "source_uri": "store://landing/backfill.csv",
        "loaded_at": LOAD_TIME,
    }
    rows = read_rows(data_dir, "detail_api")
    expected = [
        (row | default_lineage if row["source_uri"] is None else row).values()
        for row in rows
    ]
    assert_same_rows(ingest.lineage_backfill(spark, data_dir), expected)
