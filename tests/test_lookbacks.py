"""Look-backs over stored stats: pruning, offsets from UTC, and the reports written beside a result."""

from contextlib import redirect_stdout
from datetime import datetime, timezone
from io import StringIO

import pytest
from pyspark.sql import functions as F

from viewpulse.plans import dashboard as D

AS_OF = datetime(2026, 3, 31, tzinfo=timezone.utc)


def plan_text(df) -> str:
    with redirect_stdout(StringIO()) as out:
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", [D.overview_kpis, D.top_channels, D.channel_stats_lookback, D.video_stats_lookback])
def test_time_bound_reaches_the_scan(spark, sf001, query):
    assert "GreaterThanOrEqual(timestamp,2026-03-28)" in plan_text(query(spark, sf001, as_of=AS_OF))


@pytest.mark.parametrize("query", [D.overview_kpis, D.top_channels])
def test_aggregates_do_not_sort_the_lookback(spark, sf001, query):
    assert "rangepartitioning" not in plan_text(query(spark, sf001, as_of=AS_OF))


def test_offsets_near_both_ends(spark, sf001, tmp_path):
    """Local dates may lie a day outside the look-back, or inside it although the time is not."""
    inside = ["2026-03-29T06:00:00-18:00", "2026-03-31T18:00:00+18:00", "2026-03-30T00:00:00", "2026-03-31T00:00:00Z"]
    outside = ["2026-03-30T10:00:00+10:30", "2026-03-30T23:00:00-02:00"]
    row = D.channel_stats_lookback(spark, sf001, as_of=AS_OF).drop("ts").limit(1)
    times = F.explode(F.array(*map(F.lit, inside + outside)))
    row.withColumn("timestamp", times).write.parquet(f"{tmp_path}/channel_stats.parquet")
    found = D.channel_stats_lookback(spark, str(tmp_path), as_of=AS_OF).collect()
    assert sorted(x.timestamp for x in found) == sorted(inside)
    assert [x.ts for x in found] == sorted(x.ts for x in found)


def test_dashboard_report_writes_what_its_queries_return(spark, sf001, tmp_path):
    base = f"{tmp_path}/report"
    result = D.dashboard_report(spark, sf001, as_of=AS_OF, out_dir=base)
    queries = {
        "overview_kpis": D.overview_kpis, "channel_titles": D.channel_titles, "engagement_series": D.engagement_series,
        "top_channels": D.top_channels, "video_metric_series": D.video_metric_series, "video_details": D.video_details,
    }
    for name, query in queries.items():
        want = query(spark, sf001, as_of=AS_OF)
        got = spark.read.parquet(f"{base}/{name}").select(*want.columns)
        assert _rounded(got) == _rounded(want), name
        assert _rounded(want), name
    assert result.count() == 1


def test_index_dashboard_writes_what_its_queries_return(spark, sf001, tmp_path):
    base = f"{tmp_path}/index"
    result = D.index_dashboard(spark, sf001, as_of=AS_OF, out_dir=base)
    assert _rounded(result) == _rounded(D.top_videos(spark, sf001)) != []
    histogram = D.engagement_histogram(spark, sf001, as_of=AS_OF)
    assert _rounded(spark.read.parquet(f"{base}/engagement_histogram")) == _rounded(histogram) != []


def _rounded(df):
    """Rows in a fixed order; means may differ in their last digits."""
    return sorted(repr([round(x, 6) if isinstance(x, float) else x for x in row]) for row in df.collect())
