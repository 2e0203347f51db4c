"""Test column expressions on hand-picked values. Email addresses and malformed strings are synthetic."""

import base64
import hashlib
import json
from datetime import UTC, date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from spanlake.functions import identity, measures, text, times
from spanlake.schemas import STRING, struct_schema
from spanlake.session import settings
from tests.support import make_df, records


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression over the string column `value` in a session time zone with DST."""

    def assert_results(expression, cases: dict) -> None:
        df = make_df(
            spark, ({"value": value} for value in cases), struct_schema(value=STRING)
        )
        with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
            actual = records(df.withColumn("result", expression))
        assert {row["value"]: row["result"] for row in actual} == cases

    return assert_results


def short_hash(value: str) -> str:
    return hashlib.sha256(value.encode()).hexdigest()[:16]


def test_parse_timestamp_accepts_only_valid_iso_timestamps(check):
    ten_utc = datetime(2026, 5, 31, 10, tzinfo=UTC)
    valid = {
        "2026-05-31T10:00:00Z": ten_utc,
        "2026-05-31T10:00:00": ten_utc,
        "2026-05-31T15:30:00+05:30": ten_utc,
        "2026-05-31T09:30:00-00:30": ten_utc,
        "2026-05-31T10:00:00.5Z": ten_utc.replace(microsecond=500_000),
        "2026-05-31T10:00:00.000001": ten_utc.replace(microsecond=1),
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
    }
    invalid = [
        None,
        "",
        "2026-05-31",
        "2026-05-31 10:00:00",
        " 2026-05-31T10:00:00Z",
        "2026-05-31T10:00:00Z\n",
    ]
    invalid += [
        f"2026-05-31T{time_part}"
        for time_part in ("10:00Z", "24:00:00", "10:00:60", "10:00:00.", "10:00:00z")
    ]
    invalid += [
        f"2026-05-31T10:00:00{suffix}"
        for suffix in (".1234567Z", "+0530", "+05:60", "+24:00", " UTC")
    ]
    invalid += [
        "2026-02-29T10:00:00Z",
        "0000-01-01T10:00:00Z",
        "２０２６-05-31T10:00:00Z",
    ]
    check(times.parse_timestamp("value"), valid | dict.fromkeys(invalid))


def test_buckets_are_utc_and_half_open(check):
    timestamp = times.parse_timestamp("value")
    buckets = F.struct(
        times.truncate_to_hour(timestamp).alias("hour"),
        times.to_utc_date(timestamp).alias("day"),
    )
    expected_hours = {
        "2026-05-31T10:00:00.5Z": times.utc_datetime(2026, 5, 31, 10),
        "2026-05-31T23:59:59.999999Z": times.utc_datetime(2026, 5, 31, 23),
        "2026-06-01T00:00:00Z": times.utc_datetime(2026, 6, 1),
        "1969-12-31T23:59:59.5Z": times.utc_datetime(1969, 12, 31, 23),
    }
    check(
        buckets,
        {
            value: {"hour": hour, "day": hour.date()}
            for value, hour in expected_hours.items()
        },
    )
    check(
        times.start_of_day(F.lit(date(2026, 6, 1))),
        {"": times.utc_datetime(2026, 6, 1)},
    )


def test_format_utc_timestamp_emits_six_fractional_digits_or_none(check):
    cases = {
        "2026-06-01T01:00:00.25+02:00": "2026-05-31T23:00:00.250000Z",
        "2026-03-08T02:30:00.000": "2026-03-08T02:30:00Z",
        "1969-12-31T23:59:59.000001Z": "1969-12-31T23:59:59.000001Z",
        "soon": None,
    }
    check(times.format_utc_timestamp(times.parse_timestamp("value")), cases)


def test_mask_id_hashes_all_values_except_hashes_and_nulls(check):
    hashed = "0123456789abcdef"
    raw_ids = [
        "ann@example.test",
        "zoë",
        "",
        hashed.upper(),
        hashed + "\n",
        hashed + "0",
        " " + hashed,
    ]
    check(
        identity.mask_id("value"),
        {None: None, hashed: hashed} | {value: short_hash(value) for value in raw_ids},
    )


def test_hash_user_id_hashes_every_non_empty_id(check):
    raw_ids = ["ann", " ann", "0123456789abcdef"]
    check(
        identity.hash_user_id("value"),
        {None: None, "": None} | {value: short_hash(value) for value in raw_ids},
    )


def test_word_count_splits_on_unicode_whitespace(check):
    check(
        text.word_count("value"),
        {None: 0, "": 0, " \t\n": 0, " a  b ": 2, "a b　c": 3, "a​b": 1},
    )


def test_error_class_is_the_text_before_the_first_separator(check):
    cases = {
        "Timeout: a: b": "Timeout",
        "two\nlines: a": "two\nlines",
        ": a": "",
        "Tight:a": None,
        None: None,
    }
    check(text.extract_error_class("value"), cases)


def test_percent_rounds_half_up(spark):
    df = spark.createDataFrame(
        [(23, 160), (1, 3), (2, 3), (0, 7), (1, 20_000), (7, 7)],
        "part long, whole long",
    )
    actual = [row[0] for row in df.select(measures.percent("part", "whole")).collect()]
    assert actual == [14.38, 33.33, 66.67, 0.0, 0.01, 100.0]


def is_standard_json(value: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        json.loads(value, parse_constant=reject_constant)
    except ValueError:
        return False
    return True
