"""Column functions on small, odd inputs built here."""

import pytest
from pyspark.sql import functions as F

from viewpulse.functions.durations import duration_seconds, duration_valid
from viewpulse.functions.jsontext import decode_reason
from viewpulse.functions.numbers import integer_text
from viewpulse.functions.timestamps import normalize_time_text, parse_event_time, parse_stored_time


def _one(spark, col, values, ddl="x string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(col(F.col("x")).alias("y")).collect()]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-01T12:00:00Z", "2024-01-01T12:00:00Z"),
        ("2024-01-01T12:00:00.987654Z", "2024-01-01T12:00:00Z"),
        ("2024-01-01T12:00:00", "2024-01-01T12:00:00Z"),
        ("2024-01-01T12:00:00.5", "2024-01-01T12:00:00Z"),
        ("2024-1-1T2:3:4", "2024-01-01T02:03:04Z"),
        ("2024-01-01T12:00:00+07:00", "2024-01-01T12:00:00+07:00"),
        ("2024-01-01", "2024-01-01"),
        ("2024-02-30T00:00:00Z", "2024-02-30T00:00:00Z"),
        ("2024-01-01T12:00:00.1234567", "2024-01-01T12:00:00.1234567"),
        ("junk", "junk"),
        (None, None),
    ],
)
def test_normalize_time_text(spark, text, expected):
    once = _one(spark, normalize_time_text, [text])[0]
    assert once == expected
    assert _one(spark, normalize_time_text, [once])[0] == expected


@pytest.mark.parametrize(
    "text,seconds,valid",
    [
        ("PT1H2M3S", 3723, True), ("P1DT2H", 93600, True), ("P1W", 604800, True), ("P0D", 0, True),
        ("PT1.9S", 1, True), (None, 0, True), ("junk", None, False), ("P", None, False), ("PT", None, False),
        ("P1Y", None, False), ("P1M", None, False), ("", None, False), ("pt1h", None, False), ("P1DT", None, False),
    ],
)
def test_durations(spark, text, seconds, valid):
    assert _one(spark, duration_seconds, [text])[0] == seconds
    assert _one(spark, duration_valid, [text])[0] is valid


def test_event_time_shapes(spark):
    got = _one(spark, parse_event_time, ["2026-03-01T03:04:52.917957", "2026-03-01T03:04:52Z", "2026-03-01T03:04:52+00:00", "2026-03-01", "2026-02-30T00:00:00"])
    assert [g is not None for g in got] == [True, True, False, False, False]


def test_stored_time_offsets(spark):
    got = _one(spark, parse_stored_time, ["2024-01-01T12:00:00+07:00", "2024-01-01T12:00:00Z", "2024-01-01T12:00:00", "2024-01-01", "junk", "2024-1-01T12:00:00"])
    assert got[0].hour == 5 and got[1].hour == 12 and got[2].hour == 12
    assert got[3:] == [None, None, None]


def test_integer_text(spark):
    assert _one(spark, integer_text, ["12", "-5", "+7", "1.2e6", "N/A", "", "99999999999999999999", None]) == [
        12, -5, 7, None, None, None, None, None
    ]


def test_strict_json(spark):
    # Made-up message bodies, some deliberately broken.
    values = [b'{"a": 1}', b'{"a": 1} x', b"{'a': 1}", b"{oops", b"\xff\xfe", b"[1, 2]", b'  {"a": 1}  ', b'{"a":1}{"b":2}', b"1] , [2"]
    # Texts holding the escape \u0001 take the exact fallback check.
    values += [b'{"a": "\\u0001"}', b'{"a": "\\u0001"} x', b'1, "\\u0001"', b'1], ["\\u0001"']
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = [r[0] for r in df.select(decode_reason(F.col("value"))).collect()]
    assert got == [None, "json", "json", "json", "utf8", None, None, "json", "json", None, "json", "json", "json"]
