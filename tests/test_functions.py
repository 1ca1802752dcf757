"""Tests for column expressions, using hand-picked and random inputs."""

import csv
import io
from datetime import UTC, date, datetime
from random import Random

import pytest
from pyspark.sql.functions import col, transform

from scrapledger.functions import csv_text, text, times
from scrapledger.functions.numbers import null_safe_hash
from tests import brute_force
from tests.builders import make_df


@pytest.fixture
def apply(spark):
    def evaluate(function, values, dtype="string"):
        df = make_df(spark, f"n bigint, value {dtype}", enumerate(values))
        return (
            df.orderBy("n")
            .select(function(col("value")))
            .toArrow()
            .column(0)
            .to_pylist()
        )

    return evaluate


def by_name(function):
    return lambda _: function("value")


def test_year_requires_exactly_four_ascii_digits(apply):
    near_misses = ["+202", "20.0", "202 ", "2e10", "٢٠", "٢٠٢٠"]
    invalid = [None, "", "202", "20200", " 2020", "2020\n", "2020-Q1", *near_misses]
    years = apply(by_name(text.year_of), ["2020", "0007", *invalid])
    assert years == [2020, 7] + [None] * len(invalid)
    assert apply(by_name(text.is_year), invalid) == [False] * len(invalid)


def test_number_parsing_accepts_only_finite_decimals(apply):
    numbers = {
        " 84.1 ": 84.1,
        "841E-1": 84.1,
        "-2": -2.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1e-999": 0.0,
    }
    castable = ["NaN", "Infinity", "1d", "1f", "0x1p3", "1e999", "\t5"]
    invalid = [None, "", ".", ":", "1,5", "1e", *castable]
    assert apply(by_name(text.number_of), numbers) == list(numbers.values())
    assert apply(by_name(text.number_of), invalid) == [None] * len(invalid)


def test_percent_text_rounds_exact_double_half_to_even(apply):
    rates = [hundredths / 100 for hundredths in range(-300, 13000)] + [
        1234567.25,
        0.001,
        1e15,
    ]
    assert apply(text.percent_text, rates, "double") == [
        f"{rate:.1f}%" for rate in rates
    ]
    assert apply(text.percent_text, [84.25, None], "double") == ["84.2%", "n/a"]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/Los_Angeles"])
def test_timestamps_and_dates_use_utc_in_any_session_time_zone(apply, settings, zone):
    settings("spark.sql.session.timeZone", zone)
    # Daylight saving time starts in Berlin on this date, skipping 02:00 to 03:00.
    timestamp = datetime(2025, 3, 30, 2, 15, 59, tzinfo=UTC)
    almost_next_second = timestamp.replace(microsecond=999_999)
    assert apply(times.pull_stamp, [almost_next_second], "timestamp") == [
        "20250330t021559"
    ]
    assert apply(times.utc_day, [timestamp], "timestamp") == [date(2025, 3, 30)]
    assert apply(times.parse_pull_stamp, ["20250330t021559", "", "x"]) == [
        timestamp,
        None,
        None,
    ]
    assert apply(times.parse_update_stamp, ["30/03/25 02:15:59"]) == [timestamp]


def test_parse_update_stamp_returns_null_for_invalid_format_or_time(apply):
    wrong_format = [
        "1/03/25 10:00:00",
        "01/03/2025 10:00:00",
        "01/03/25 10:00:00 ",
        "01/03/25",
    ]
    out_of_range = [
        "29/02/25 10:00:00",
        "01/13/25 10:00:00",
        "01/03/25 24:00:00",
        "01/03/25 10:00:60",
    ]
    assert apply(times.parse_update_stamp, wrong_format + out_of_range) == [None] * 8


def test_null_safe_hash_distinguishes_null_positions(spark):
    df = make_df(
        spark, "a string, b string", [(None, "A"), ("A", None), ("", "A"), ("A", "")]
    )
    assert df.select(null_safe_hash(["a", "b"])).distinct().count() == 4


def parse_csv(body):
    return transform(csv_text.split_records(body), csv_text.split_fields)


def test_csv_fields_round_trip(apply):
    rng = Random(1)

    def make_random_field():
        return "".join(rng.choices('ab ,"\n\r\\é', k=rng.randrange(5)))

    tables = [
        [[make_random_field() for _ in range(3)] for _ in range(3)] for _ in range(2000)
    ]
    bodies = []
    for table in tables:
        body = io.StringIO()
        csv.writer(
            body, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerows(table)
        bodies.append(body.getvalue())
    assert apply(parse_csv, bodies) == tables
    assert all(apply(csv_text.has_sound_quoting, bodies))


def test_csv_parsing_and_quote_validation_match_python_reader(apply):
    # Randomly generated CSV, most of it malformed.
    rng = Random(2)
    tokens = ["a", " ", ",", '"', '"', "\n", "\r\n", "\\"]
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(5000)]
    assert apply(parse_csv, bodies) == [
        brute_force.parse_csv_records(body) for body in bodies
    ]
    quotes_closed = list(map(brute_force.closes_its_quotes, bodies))
    assert apply(csv_text.has_sound_quoting, bodies) == quotes_closed


def test_bare_carriage_return_is_not_a_record_delimiter(apply):
    assert apply(parse_csv, ["a\rb,c\r\r\nd"]) == [[["a\rb", "c\r"], ["d"]]]


def test_large_fields_and_records_do_not_overflow_the_stack(apply):
    long_field = '"' + 'x""' * 300_000 + '"'
    wide_record = ",".join(['"y"'] * 300_000)
    body = f"{long_field}\n{wide_record}\n"
    assert apply(parse_csv, [body]) == [[['x"' * 300_000], ["y"] * 300_000]]
    assert apply(csv_text.has_sound_quoting, [body, body + '"']) == [True, False]
