"""The seven-row golden case through the hourly metrics, the document sinks and the reports."""

from datetime import datetime, timezone

import pytest

from tests.builders import GOLDEN, message_rows, write_messages
from viewpulse.plans import analytics as A
from viewpulse.plans import dashboard as D
from viewpulse.plans import streams as T

AS_OF = datetime(2024, 1, 2, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("golden"))
    write_messages(spark, message_rows(GOLDEN), d)
    return d


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_video_hourly(spark, golden_dir):
    got = _rows(A.video_hourly(spark, golden_dir), [
        "window_start", "video_id", "title", "views_growth", "likes_growth", "comments_growth",
        "total_views", "total_likes", "total_comments", "engagement_rate", "data_points",
    ])
    h12, h13 = datetime(2024, 1, 1, 12), datetime(2024, 1, 1, 13)
    want = sorted([
        (h12, "v1", "Intro", 600, 300, 50, 1600, 400, 50, 0.2, 3),
        (h13, "v1", "Intro", 0, 0, 0, 2000, 450, 50, 0.25, 1),
        (h12, "v2", "Zero", 0, 0, 0, 0, 5, 0, 0.0, 1),
        (h12, "v3", "Old", 0, 0, 0, 100, 10, 10, 0.2, 1),
        (h12, "v3", "New", 0, 0, 0, 400, 20, 20, 0.1, 1),
    ])
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:9] == w[:9] and g[10] == w[10]
        assert g[9] == pytest.approx(w[9])


def test_channel_hourly(spark, golden_dir):
    got = _rows(A.channel_hourly(spark, golden_dir), [
        "window_start", "channel_id", "publish_date", "avg_engagement", "avg_likes", "avg_views", "avg_comments", "video_count",
    ])
    h12, h13 = datetime(2024, 1, 1, 12), datetime(2024, 1, 1, 13)
    want = sorted([
        (h12, "c1", "2024-01-01T00:00:00Z", 0.2, 260.0, 4100 / 3, 30.0, 3),
        (h12, "c1", "2024-01-01T06:00:00Z", 0.0, 5.0, 0.0, 0.0, 1),
        (h13, "c1", "2024-01-01T00:00:00Z", 0.25, 450.0, 2000.0, 50.0, 1),
        (h12, "c2", "2024-01-01T00:00:00Z", 0.15, 15.0, 250.0, 15.0, 2),
    ])
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and g[7] == w[7]
        assert g[3:7] == pytest.approx(w[3:7])


def test_channel_hourly_merged(spark, golden_dir):
    rows = {(r.window_start.hour, r.channel_id): r for r in A.channel_hourly_merged(spark, golden_dir).collect()}
    r = rows[(12, "c1")]
    assert (r.avg_engagement, r.avg_likes, r.avg_views, r.avg_comments, r.video_count) == pytest.approx(
        (0.15, 196.25, 1025.0, 22.5, 4)
    )


def test_video_sink_keeps_group_with_newest_snapshot(spark, golden_dir):
    docs = {r.doc_id: r for r in A.video_analytics_sink(spark, golden_dir).collect()}
    assert set(docs) == {"v1_2024-01-01T12:00:00Z", "v1_2024-01-01T13:00:00Z", "v2_2024-01-01T12:00:00Z", "v3_2024-01-01T12:00:00Z"}
    assert docs["v3_2024-01-01T12:00:00Z"].title == "New"
    v1 = docs["v1_2024-01-01T12:00:00Z"]
    assert (v1.views_growth_rate, v1.views_per_hour, v1.total_views) == (600.0, 600.0, 1600)
    assert (v1.window_start, v1.window_end, v1.timestamp) == ("2024-01-01T12:00:00Z", "2024-01-01T13:00:00Z", "2026-03-31T00:00:00Z")


def test_channel_sink_keeps_group_with_newest_snapshot(spark, golden_dir):
    docs = {r.doc_id: r for r in A.channel_analytics_sink(spark, golden_dir).collect()}
    assert set(docs) == {"c1_2024-01-01T12:00:00Z", "c1_2024-01-01T13:00:00Z", "c2_2024-01-01T12:00:00Z"}
    assert docs["c1_2024-01-01T12:00:00Z"].publish_date == "2024-01-01T00:00:00Z"
    assert docs["c1_2024-01-01T12:00:00Z"].video_count == 3


def test_sink_write_is_idempotent(spark, golden_dir, tmp_path):
    path = str(tmp_path / "video_analytics")
    first = A.video_analytics_sink(spark, golden_dir, table_dir=path).collect()
    again = A.video_analytics_sink(spark, golden_dir, table_dir=path).collect()
    assert sorted(first) == sorted(again)


def test_streaming_equals_batch(spark, golden_dir, tmp_path):
    stream = {r.doc_id: r.asDict() for r in T.stream_video_hourly(spark, golden_dir, str(tmp_path / "a")).collect()}
    batch = {r.doc_id: r.asDict() for r in A.video_analytics_sink(spark, golden_dir).collect()}
    assert stream.keys() == batch.keys()
    for k in stream:
        s, b = dict(stream[k]), dict(batch[k])
        s.pop("timestamp"), b.pop("timestamp")
        assert s == pytest.approx(b)


@pytest.fixture(scope="module")
def stored_dir(spark, golden_dir, tmp_path_factory):
    """video_stats and channel_stats fed from the golden case by the hourly job."""
    d = str(tmp_path_factory.mktemp("stored"))
    T.feed_stats_collections(spark, golden_dir, d).count()
    return d


def test_channel_engagement(spark, stored_dir):
    rows = {r.channel_id: r for r in D.channel_engagement(spark, stored_dir).collect()}
    c1, c2 = rows["c1"], rows["c2"]
    assert (c1.overall_engagement, c1.overall_likes, c1.overall_views, c1.total_videos) == pytest.approx(
        (0.15, 715 / 3, 10100 / 9, 5)
    )
    assert (c2.overall_engagement, c2.overall_likes, c2.overall_views, c2.total_videos) == pytest.approx((0.15, 15, 250, 2))
    assert (c1.first_seen, c1.last_seen) == ("2024-01-01T12:00:00Z", "2024-01-01T14:00:00Z")


def test_video_trends(spark, stored_dir):
    v1 = [r for r in D.video_trends(spark, stored_dir).collect() if r.video_id == "v1"][0]
    assert (v1.avg_views, v1.view_growth, v1.avg_likes, v1.like_growth, v1.data_points) == (1525.0, 1000, 307.5, 350, 4)
    assert v1.first_tracked == datetime(2024, 1, 1, 12) and v1.last_tracked == datetime(2024, 1, 1, 13)


def test_overview_kpis(spark, stored_dir):
    (k,) = D.overview_kpis(spark, stored_dir, as_of=AS_OF).collect()
    assert (k.total_channels, k.total_videos, k.avg_likes) == (2, 7, 182)
    assert k.avg_engagement == pytest.approx(0.15)


def test_top_channels_break_rounded_ties_by_title(spark, stored_dir):
    top = D.top_channels(spark, stored_dir, as_of=AS_OF).collect()
    assert [(r.rank, r.channel_title) for r in top] == [(1, "Channel One"), (2, "Channel Two")]


def test_kpi_labels(spark, stored_dir):
    labels = {(r.kind, r.rank): r for r in D.kpi_labels(spark, stored_dir, as_of=AS_OF).collect()}
    assert labels[("kpi", None)].engagement_label == "15.00%"
    assert labels[("kpi", None)].likes_label == "182"
    assert labels[("top", 1)].likes_label is None


def test_drilldown_follows_first_title(spark, stored_dir):
    titles = D.channel_titles(spark, stored_dir, as_of=AS_OF).collect()
    assert [(t.position, t.channel_title) for t in sorted(titles, key=lambda t: t.position)] == [
        (1, "Channel One"), (2, "Channel Two")
    ]
    rows = D.channel_drilldown(spark, stored_dir, title="Channel Two", as_of=AS_OF).collect()
    assert sorted(r.title for r in rows) == ["New", "Old"]
    assert D.channel_drilldown(spark, stored_dir, title="No Such Channel", as_of=AS_OF).count() == 0


def test_empty_lookback_gives_no_kpi_row(spark, stored_dir):
    assert D.overview_kpis(spark, stored_dir, as_of=datetime(2030, 1, 1, tzinfo=timezone.utc)).count() == 0
    assert D.kpi_labels(spark, stored_dir, as_of=datetime(2030, 1, 1, tzinfo=timezone.utc)).count() == 0


def test_compacted_tables_read_the_same(spark, golden_dir, tmp_path):
    from viewpulse.sinks import analytics as sink

    path = str(tmp_path / "va")
    A.video_analytics_sink(spark, golden_dir, table_dir=path)
    A.video_analytics_sink(spark, golden_dir, table_dir=path)
    compacted = sink.compact_analytics(spark, path, str(tmp_path / "va2"))
    assert sorted(sink.read_video_analytics(spark, path).collect()) == sorted(sink.read_video_analytics(spark, compacted).collect())


def test_backfill_twice_gives_the_same_tables(spark, golden_dir, tmp_path):
    base = str(tmp_path / "backfill")
    first = sorted(A.backfill_analytics(spark, golden_dir, out_dir=base).collect())
    second = sorted(A.backfill_analytics(spark, golden_dir, out_dir=base).collect())
    assert first == second and len(first) == 4


def test_lookback_hours_are_bounded(spark, stored_dir):
    with pytest.raises(ValueError):
        D.channel_stats_lookback(spark, stored_dir, as_of=AS_OF, hours=73)
    with pytest.raises(ValueError):
        D.video_stats_lookback(spark, stored_dir, channel_id="c1", as_of=AS_OF, hours=0.5)
    assert D.channel_stats_lookback(spark, stored_dir, as_of=AS_OF, hours=72).count() == 4


def test_absent_optional_columns_read_as_nulls(spark, stored_dir, tmp_path):
    # A made-up collection written without its optional average columns.
    d = str(tmp_path)
    spark.read.parquet(f"{stored_dir}/channel_stats.parquet").drop("avg_likes", "avg_views").write.parquet(
        f"{d}/channel_stats.parquet"
    )
    (k,) = D.overview_kpis(spark, d, as_of=AS_OF).collect()
    assert (k.total_channels, k.total_videos, k.avg_likes) == (2, 7, 0)


def test_channel_daily(spark, golden_dir):
    rows = {r.channel_id: r for r in A.channel_daily(spark, golden_dir).collect()}
    c1, c2 = rows["c1"], rows["c2"]
    assert (c1.videos, c1.snapshots, c1.views_growth, c1.likes_growth) == (2, 5, 1000, 350)
    assert c1.avg_engagement == pytest.approx((0.1 + 0.2 + 0.3 + 0.25 + 0.0) / 5)
    assert (c2.videos, c2.snapshots, c2.views_growth) == (1, 2, 300)
