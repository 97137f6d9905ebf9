"""Edge-case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from logtally.functions import draws, grading, text, utc
from logtally.functions.columns import floor_div
from logtally.operators.synthesis import burst_size
from tests.comparing import rows


def evaluate_expressions(spark, schema: str, inputs, *expressions) -> list:
    """Evaluate the expressions for each input and return the results in input order."""
    indexed_rows = [
        (i, *(value if isinstance(value, tuple) else (value,)))
        for i, value in enumerate(inputs)
    ]
    results = rows(
        spark.createDataFrame(indexed_rows, f"n int, {schema}").select(
            "n", *expressions
        )
    )
    return [row[1] if len(expressions) == 1 else row[1:] for row in results]


def check(spark, schema: str, cases: dict, *expressions) -> None:
    assert (
        dict(zip(cases, evaluate_expressions(spark, schema, cases, *expressions)))
        == cases
    )


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Kathmandu"])
def zoned(spark, request):
    """Return a new Spark session set to the parametrized time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", request.param)
    return session


def test_parse_timestamp(zoned):
    expected = datetime(2024, 1, 1, 0, 0, 9)
    valid_cases = {
        "2024-01-01T00:00:09": expected,
        "2024-01-01 00:00:09": expected,
        "  2024-01-01T00:00:09Z ": expected,
        "2024-01-01T02:00:09+02:00": expected,
        "2023-12-31T18:30:09-05:30": expected,
        "2024-01-01T00:00:09.1234567": expected.replace(microsecond=123456),
        " 2024-01-01 ": datetime(2024, 1, 1),
        "1969-12-31T23:59:59": datetime(1969, 12, 31, 23, 59, 59),
        # DST transitions: in New York, the first time does not exist and the second is ambiguous.
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-11-03T01:30:00": datetime(2024, 11, 3, 1, 30),
    }
    malformed = [
        None,
        "",
        "now",
        "170830",
        "1704067200",
        "04/03/2024 10:15",
        "08:30:00",
    ]
    out_of_range = [
        "2024-02-30T00:00:00",
        "2023-02-29",
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:00+25:00",
    ]
    check(
        zoned,
        "t string",
        valid_cases | dict.fromkeys(malformed + out_of_range),
        utc.parse_timestamp("t"),
    )


def test_timestamps_are_bucketed_and_formatted_in_utc(zoned):
    timestamp = utc.parse_timestamp("t")
    cases = {
        "2024-03-10T02:30:19.999Z": (
            datetime(2024, 3, 10, 2, 30, 10),
            date(2024, 3, 10),
            2,
            "2024-03-10T02:30:19",
            "2024-03-10T02:30:19.999Z",
        ),
        "1969-12-31T23:59:59.05Z": (
            datetime(1969, 12, 31, 23, 59, 50),
            date(1969, 12, 31),
            23,
            "1969-12-31T23:59:59",
            "1969-12-31T23:59:59.050Z",
        ),
        None: (None,) * 5,
    }
    converters = [utc.utc_date, utc.utc_hour, utc.wire_timestamp, utc.iso_millis]
    check(
        zoned,
        "t string",
        cases,
        utc.floor_time(timestamp, 10),
        *(convert(timestamp) for convert in converters),
    )


def test_floor_div_is_exact(spark):
    cases = {v: v // 10 for v in (0, 9, 10, -1, -10, -11, 2**63 - 1)}
    check(spark, "v long", cases, floor_div(F.col("v"), 10))


def test_severity_thresholds_are_exclusive(spark):
    cases = {0: "normal", 10: "normal", 11: "warning", 30: "warning", 31: "critical"}
    check(spark, "errors int", cases, grading.classify_severity("errors"))


def test_error_rate_rounds_half_up_and_alerts_on_rounded_value(spark):
    cases = {
        (0, 0): (None, False),
        (1, 16): (6.3, False),
        (3, 2000): (0.2, False),
        (23, 80): (28.8, True),
        (2004, 10_000): (20.0, False),
        (2005, 10_000): (20.1, True),
        (10**12, 3 * 10**12): (33.3, True),
    }
    check(
        spark,
        "errors long, events long",
        cases,
        *grading.error_rate_columns("errors", "events"),
    )


def test_latency_buckets_are_powers_of_two(spark):
    boundary_cases = {
        2**k + d: 2 ** ((2**k + d).bit_length() - 1)
        for k in range(1, 31)
        for d in (-1, 0, 1)
    }
    cases = {None: None, -1: None, 0: 0, 2**31 - 1: 2**30, **boundary_cases}
    check(spark, "response_time_ms int", cases, grading.latency_bucket())


def test_status_classes(spark):
    cases = {
        None: "missing",
        -200: "other",
        99: "other",
        100: "1xx",
        404: "4xx",
        599: "5xx",
        600: "other",
    }
    check(spark, "status_code int", cases, grading.status_class())


def test_burst_size(spark):
    check(
        spark,
        "v int",
        {None: 1, -5: 1, 0: 1, 1: 1, 2: 2, 1000: 1000, 1001: 1000},
        burst_size("v"),
    )


def test_time_of_day(spark):
    cases = {
        "2024-01-01T08:30:00": "08:30:00",
        "aTbTc": "b",
        "abc": "",
        "2024t08": "",
        "": "",
        None: "",
    }
    check(spark, "t string", cases, text.time_of_day("t"))


def test_message_pattern_keeps_first_line_and_masks_only_ascii_digits(spark):
    check(
        spark,
        "m string",
        {"a12 b3\nc4": "a# b#", "٣ 3\r\n": "٣ #\r", "": ""},
        text.message_pattern("m"),
    )


def test_contains_any_matches_literally_and_ignores_only_ascii_case(spark):
    cases = {
        "x\nNO Peer": True,
        "no  peer": False,
        "1+1 (É)": True,
        "1+1 (é)": False,
        "11 É": False,
    }
    check(spark, "m string", cases, text.contains_any("m", ["no peer", "1+1 (É)"]))


def test_only_asterisk_is_treated_as_wildcard(spark):
    cases = {
        "a_%\\": True,
        "a_%\\\nb": True,
        "ab%\\": False,
        "a_b\\": False,
        "xa_%\\": False,
        "A_%\\": False,
    }
    check(spark, "name string", cases, text.matches_wildcard("name", "a_%\\*"))


def test_random_draws_are_uniform_over_inclusive_range(spark):
    value = draws.between(draws.draw(1, "test", "id"), F.lit(-1), F.lit(2))
    counts = dict(rows(spark.range(40_000).groupBy(value).count()))
    assert counts == pytest.approx(dict.fromkeys(range(-1, 3), 10_000), rel=0.04)
