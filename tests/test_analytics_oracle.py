"""The analytics queries equal their DuckDB SQL statements on the sample tables."""

import os

import pytest

from tests.compare import assert_matches
from viewpulse.plans import analytics as A

CASES = [
    ("engagement_ratio", A.engagement_ratio, A.ENGAGEMENT_RATIO_SQL),
    ("flatten_snapshots", A.flatten_snapshots, A.FLATTEN_SNAPSHOTS_SQL),
    ("tumbling_windows", A.tumbling_windows, A.TUMBLING_WINDOWS_SQL),
    ("video_hourly", A.video_hourly, A.VIDEO_HOURLY_SQL),
    ("channel_hourly", A.channel_hourly, A.CHANNEL_HOURLY_SQL),
    ("channel_hourly_merged", A.channel_hourly_merged, A.CHANNEL_HOURLY_MERGED_SQL),
    ("hourly_rates", A.hourly_rates, A.HOURLY_RATES_SQL),
    ("video_analytics_sink", A.video_analytics_sink, A.VIDEO_ANALYTICS_SINK_SQL),
    ("channel_analytics_sink", A.channel_analytics_sink, A.CHANNEL_ANALYTICS_SINK_SQL),
    ("late_arrivals", A.late_arrivals, A.LATE_ARRIVALS_SQL),
    ("decode_tolerant", A.decode_tolerant, A.DECODE_TOLERANT_SQL),
    ("multi_topic_scan", A.multi_topic_scan, A.MULTI_TOPIC_SCAN_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, query, sql):
    assert_matches(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, name, query, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables")
    assert_matches(query(spark, odd), odd, sql)
