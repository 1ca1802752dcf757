"""Test that a file's status and records are independent of its size and block boundaries.

All test files are synthetic, and most are deliberately malformed.
"""

from collections import Counter
from itertools import product
from random import Random

import pytest

from scrapledger.datasets import API, EXPORT, TOTALS
from scrapledger.operators import landed
from scrapledger.sources import landing
from scrapledger.sources.landing import (
    BLOCK_BYTES_SETTING,
    WHOLE_FILE_BYTES_SETTING,
    read_landing,
)
from scrapledger.sources.lines import join_lines
from tests.builders import landed_file, uploaded, write_tables
from tests.compare import assert_same_rows, to_sorted_rows


def get_statuses_and_records(files):
    """Return each file's status and the parsed records of the valid files."""
    texts, status = files.texts_and_status()
    valid_texts = texts.join(
        status.where("status = 'good'"), list(landed.FILE_KEY), "left_semi"
    )
    records = landed.parse_api_records(valid_texts).select(
        "file_id", "geo", "unit", "extra_fields"
    )
    return to_sorted_rows(status.select("file_id", "status", "n_rows")), to_sorted_rows(
        records
    )


def make_landing(spark, folder, uploads=(), whole=()):
    blocks = [block for _, file_blocks in uploads for block in file_blocks]
    files = [file for file, _ in uploads]
    write_tables(folder, bulk_files=files, bulk_blocks=blocks, landed_files=whole)
    return read_landing(spark, str(folder), API, uploads=bool(uploads))


def write_raw_files(route_dir, contents):
    (route_dir / "totals").mkdir(parents=True)
    for n, content in enumerate(contents):
        (route_dir / f"totals/feed_20250801t000000_{n}.csv").write_bytes(content)


def test_random_block_splits_match_whole_file_read(spark, tmp_path):
    rng = Random(1)
    fields = [
        "",
        "a",
        " ",
        '"',
        '""',
        '"b"',
        '"c,\r\n""d"',
        '"e"f',
        'g"',
        "\r",
        '"\n,\n"',
        "é🚗",
    ]

    def generate_csv():
        records = [",".join(rng.choices(fields, k=2)) for _ in range(rng.randrange(5))]
        header_lines = [
            rng.choice(["", "\n"]),
            rng.choice(["geo,unit", '"x\ny",geo\r', " "]),
        ]
        return rng.choice(["\n", "\r\n"]).join(header_lines + records)

    files = [landed_file(n, generate_csv()) for n in range(400)]
    files.append(landed_file(400, "geo,unit\n" + 'a,"\nb,""c"""\r\n' * 200))
    sizes = [len(file["body"]) for file in files]
    split_offsets = [
        rng.choices(range(n + 1), k=rng.choice([1, 4, n])) for n in sizes[:-1]
    ]
    uploads = list(map(uploaded, files, [*split_offsets, range(sizes[-1])]))

    status, records = get_statuses_and_records(
        make_landing(spark, tmp_path / "whole", whole=files)
    )
    assert {name for _, name, _ in status} == {"good", "blank", "malformed"}
    assert get_statuses_and_records(make_landing(spark, tmp_path / "cut", uploads)) == (
        status,
        records,
    )


@pytest.mark.parametrize("cap", [9, 14])
def test_record_size_limit_is_independent_of_block_size(spark, tmp_path, settings, cap):
    settings(landed.MAX_RECORD_BYTES_SETTING, cap)
    fields = ["T" * n for n in range(5, 15)] + [
        '"' + "\n" * n + '"' for n in range(3, 13)
    ]
    bodies = [
        f"geo,unit{newline}" + f"a,b{newline}" * 20 + f"é,{field}" + suffix
        for field in fields
        for newline, suffix in (("\n", ""), ("\n", "\nc,d"), ("\r\n", "\r\n"))
    ]
    cases = list(product(bodies, [1, 2, 7, 50, 1000]))
    files = [landed_file(n, body) for n, (body, _) in enumerate(cases)]
    split_offsets = [range(size, len(body), size) for body, size in cases]

    status, records = get_statuses_and_records(
        make_landing(spark, tmp_path / "whole", whole=files)
    )
    n_valid = 15 * sum(len(f"é,{field}".encode()) <= cap for field in fields)
    assert Counter(row[1] for row in status) == {
        "good": n_valid,
        "malformed": len(files) - n_valid,
    }
    split_files = make_landing(
        spark, tmp_path / "cut", list(map(uploaded, files, split_offsets))
    )
    assert get_statuses_and_records(split_files) == (status, records)


def test_unclosed_quote_does_not_buffer_rest_of_file(spark, tmp_path, settings):
    settings(landed.MAX_RECORD_BYTES_SETTING, 100)
    bodies = [f"geo\n{prefix}" + "a\n" * 500 for prefix in ("", '"')]
    uploads = [
        uploaded(landed_file(n, body), range(0, 999, 30))
        for n, body in enumerate(bodies)
    ]
    texts, status = make_landing(spark, tmp_path, uploads).texts_and_status()
    assert_same_rows(
        status.select("status", "n_rows"), [("good", 500), ("malformed", None)]
    )
    assert max(len(row.body) for row in texts.collect()) < 100


@pytest.mark.parametrize("limit", [0, 10**6], ids=["in splits", "whole"])
def test_raw_files_parse_identically_whole_or_split(spark, tmp_path, settings, limit):
    bodies = [
        'geo,unit\nAA,T\nBB,"open\n' + "CC,T\n" * 98,
        "\N{BYTE ORDER MARK}geo,unit\r\n" + 'AA,"two\r\nlines"\r\n' * 300,
        "geo,unit",
        "",
    ]
    write_raw_files(tmp_path / API, [body.encode() for body in bodies])
    settings(WHOLE_FILE_BYTES_SETTING, limit)
    settings("spark.sql.files.maxPartitionBytes", 1500)

    status, records = get_statuses_and_records(read_landing(spark, str(tmp_path), API))
    assert status == [
        (0, "malformed", None),
        (1, "good", 300),
        (2, "good", 0),
        (3, "blank", None),
    ]
    assert records == [(1, "AA", "two\r\nlines", None)] * 300


@pytest.mark.parametrize("block_bytes", [1, 10, 10**6])
def test_block_read_preserves_leading_and_trailing_bytes(
    spark, tmp_path, settings, block_bytes
):
    bom = "\N{BYTE ORDER MARK}".encode()
    suffixes = [
        b"",
        b"\n",
        b"\r",
        b"\r\n",
        b"\r\r",
        b"\n\n",
        b"\n\r",
        b"\xff",
        b"\xe2\x82\n",
    ]
    texts = [b"", b"geo,unit\n" + b"AA,B\r\n" * 9 + b"BB,C"]
    write_raw_files(
        tmp_path / API, map(b"".join, product([b"", bom, bom * 2], texts, suffixes))
    )
    whole_file_result = get_statuses_and_records(
        read_landing(spark, str(tmp_path), API)
    )
    assert {"C", "C\r", "C\r\r", "C\N{REPLACEMENT CHARACTER}"} < {
        row[2] for row in whole_file_result[1]
    }

    settings(WHOLE_FILE_BYTES_SETTING, 0)
    settings(BLOCK_BYTES_SETTING, block_bytes)
    settings("spark.sql.files.maxPartitionBytes", 45)
    settings("spark.sql.files.openCostInBytes", 0)
    assert (
        get_statuses_and_records(read_landing(spark, str(tmp_path), API))
        == whole_file_result
    )


@pytest.mark.parametrize("lines_per_batch", [1, 7, 10_000])
def test_join_lines_builds_blocks_without_shuffle(
    spark, tmp_path, settings, capsys, lines_per_batch
):
    rng = Random(2)
    texts = [
        "".join(rng.choices("ab\r\n\né", k=n)) + "z" for n in (0, 9, 30, 700, 1500)
    ]
    for n, text in enumerate(texts):
        (tmp_path / f"{n}.txt").write_bytes(text.encode())
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", lines_per_batch)
    settings("spark.sql.files.maxPartitionBytes", 400)
    settings("spark.sql.files.openCostInBytes", 0)
    lines = spark.read.text(str(tmp_path), lineSep="\n").selectExpr(
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )
    blocks = join_lines(lines, block_bytes=50)
    blocks.explain()
    assert "Exchange" not in capsys.readouterr().out

    block_rows = sorted(blocks.collect())
    assert len({(block.file, block.block_no) for block in block_rows}) == len(
        block_rows
    )
    assert 50 <= max(block.n_read for block in block_rows) < 100
    for n, text in enumerate(texts):
        assert (
            "".join(block.body for block in block_rows if block.file == f"{n}.txt")
            == text
        )


def test_wide_exports_split_by_bytes_match_whole_file_read(spark, tmp_path, settings):
    def load_export():
        texts, status = read_landing(spark, str(tmp_path), EXPORT).texts_and_status()
        assert_same_rows(status.select("status", "n_rows"), [("good", 200)])
        max_body_length = max(len(row.body) for row in texts.collect())
        return (
            to_sorted_rows(landed.parse_export_records(texts, TOTALS)),
            max_body_length,
        )

    records = [",".join([f'"{n}\n{"wide " * 10}"'] * 19) for n in range(200)]
    write_raw_files(tmp_path / EXPORT, ["\r\n".join(["header", *records]).encode()])
    settings(landed.MAX_RECORD_BYTES_SETTING, 2000)
    whole_file_records, _ = load_export()
    settings(WHOLE_FILE_BYTES_SETTING, 0)
    settings(BLOCK_BYTES_SETTING, 5000)
    block_records, max_body_length = load_export()
    assert block_records == whole_file_records
    assert max_body_length < 5000 + 2000


def test_oversized_line_is_skipped_and_fails_only_its_file(
    spark, tmp_path, settings, monkeypatch
):
    line = b"AA,T\r" * 100
    write_raw_files(
        tmp_path / API, [line, b"geo,unit\n" + line + b"\nBB,T\n", b"geo,unit\nCC,T"]
    )
    settings(landed.MAX_RECORD_BYTES_SETTING, 50)
    whole_file_result = get_statuses_and_records(
        read_landing(spark, str(tmp_path), API)
    )
    assert [name for _, name, _ in whole_file_result[0]] == [
        "malformed",
        "malformed",
        "good",
    ]
    monkeypatch.setattr(landing, "DEFAULT_WHOLE_FILE_BYTES", 0)
    assert (
        get_statuses_and_records(read_landing(spark, str(tmp_path), API))
        == whole_file_result
    )


@pytest.mark.parametrize("limit", [0, 10**6], ids=["in splits", "whole"])
def test_small_files_are_combined_into_few_partitions(spark, tmp_path, settings, limit):
    cores = spark.sparkContext.defaultParallelism
    write_raw_files(tmp_path / API, [b"geo,unit\nAA,T\n"] * 160 * cores)
    settings(WHOLE_FILE_BYTES_SETTING, limit)
    result = read_landing(spark, str(tmp_path), API)
    assert result.keys().count() == 160 * cores
    for df in (result.whole, *(read(files) for files, read in result.in_blocks)):
        assert df.sparkSession is spark
        assert df.rdd.getNumPartitions() < 5 * cores
