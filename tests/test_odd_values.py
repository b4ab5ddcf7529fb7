"""Odd values: texts that end in a line break are no numbers or times, and extreme counters stop no job."""

import pytest
from pyspark.sql import functions as F

from tests.builders import message_rows, snapshot, write_messages
from viewpulse.functions.durations import duration_seconds, duration_valid
from viewpulse.functions.numbers import integer_text
from viewpulse.functions.timestamps import normalize_time_text, parse_event_time, parse_stored_time
from viewpulse.plans import analytics


@pytest.mark.parametrize("convert, text", [
    (integer_text, "12"), (duration_seconds, "PT5S"), (parse_event_time, "2024-01-01T00:00:00"), (parse_event_time, "2024-01-01T00:00:00Z"),
    (parse_stored_time, "2024-01-01T00:00:00+01:00"),
])
def test_a_line_break_at_the_end_spoils_a_value(spark, convert, text):
    rows = spark.createDataFrame([(text,), (text + "\n",)], "t string")
    assert [r.v is None for r in rows.select(convert(F.col("t")).alias("v")).collect()] == [False, True]


def test_other_texts_with_a_line_break(spark):
    rows = spark.createDataFrame([("PT5S\n", "2024-01-01T00:00:00\n")], "d string, t string")
    assert tuple(rows.select(duration_valid(F.col("d")), normalize_time_text(F.col("t"))).first()) == (False, "2024-01-01T00:00:00\n")


def test_extreme_counters_leave_other_groups_alone(spark, tmp_path):
    """Made-up counters at both ends of 64 bits: their growth is unknown, all else is counted."""
    at = "2024-01-01T12:{:02d}:00".format
    shots = [snapshot("wild", "T", "c", "C", "2024-01-01T00:00:00Z", v, 1, 1, at(i)) for i, v in enumerate([-(2**63), 2**63 - 1])]
    shots += [snapshot("calm", "T", "c", "C", "2024-01-01T00:00:00Z", v, 1, 1, at(i)) for i, v in enumerate([5, 9])]
    data = write_messages(spark, message_rows(shots), str(tmp_path))
    assert {r.video_id: (r.views_growth, r.total_views) for r in analytics.video_hourly(spark, data).collect()} == {"wild": (None, 2**63 - 1), "calm": (4, 9)}
    assert analytics.video_analytics_sink(spark, data).count() == 2
    assert analytics.channel_daily(spark, data).count() == 1
