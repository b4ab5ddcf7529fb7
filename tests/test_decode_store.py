"""Decoding, engagement ratio and the store tables on rows built here."""

from datetime import timedelta

import pytest

from tests.builders import message_rows, snapshot, write_messages
from viewpulse.plans import analytics as A
from viewpulse.plans import store as S


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("odd_messages"))
    big = snapshot("big", "Big", "c1", "C", "2024-01-01T00:00:00Z", 3_000_000_000, 10, 0, "2024-01-01T10:00:00")
    quoted = snapshot("q", "Quoted", "c1", "C", "2024-01-01T00:00:00Z", 10, 1, 1, "2024-01-01T10:00:00Z")
    quoted["statistics"]["view_count"] = "12"
    zero = snapshot("z", "Zero", "c1", "C", "2024-01-01T00:00:00Z", 0, 1, 1, "2024-01-01T10:01:00")
    nolikes = snapshot("n", "NoLikes", "c1", "C", "2024-01-01T00:00:00Z", 10, None, 1, "2024-01-01T10:02:00")
    noviews = snapshot("nv", "NoViews", "c1", "C", "2024-01-01T00:00:00Z", None, 1, 1, "2024-01-01T10:03:00")
    nostats = snapshot("ns", "NoStats", "c1", "C", "2024-01-01T00:00:00Z", 1, 1, 1, "2024-01-01T10:04:00")
    del nostats["statistics"]
    rows = message_rows([big, quoted, zero, nolikes, noviews, nostats, b"{oops", b"\xff\xfe"])
    rows.append(rows[0])  # the same message landed twice
    write_messages(spark, rows, d)
    return d


def test_decode_keeps_64_bit_counters_and_nulls_wrong_types(spark, odd_dir):
    rows = {r.video_id: r for r in A.decode_snapshots(spark, odd_dir).collect()}
    assert set(rows) == {"big", "q", "z", "n", "nv", "ns"}
    assert rows["big"].statistics.view_count == 3_000_000_000
    assert rows["q"].statistics.view_count is None and rows["q"].statistics.like_count == 1
    assert rows["ns"].statistics is None


def test_engagement_ratio_guards(spark, odd_dir):
    r = {x.video_id: x.engagement_ratio for x in A.engagement_ratio(spark, odd_dir).collect()}
    assert r["z"] == 0.0 and r["nv"] == 0.0 and r["ns"] == 0.0
    assert r["n"] is None
    assert r["big"] == pytest.approx(10 / 3_000_000_000)


def test_tolerant_decode_counts(spark, odd_dir):
    rows = A.decode_tolerant(spark, odd_dir).collect()
    assert len(rows) == 8
    assert sorted(r.reason for r in rows if not r.valid) == ["json", "utf8"]


@pytest.fixture(scope="module")
def raw_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("raw"))
    newer = snapshot("v1", "Newer", "c1", "Chan", "2024-01-01T00:00:00Z", 20, 2, 0, "2024-01-01T12:00:00")
    older = snapshot("v1", "Older", "c1", "Chan", "2024-01-01T00:00:00Z", 10, 1, 0, "2024-01-01T11:00:00")
    no_url = snapshot("v2", "NoUrl", "c2", "Other", "2024-01-01T00:00:00Z", 5, 1, 0, "2024-01-01T12:30:00")
    del no_url["url"]
    first = message_rows([newer, no_url], topic="video_stats_raw")
    # The older snapshot reaches the broker last.
    last = message_rows([older], topic="video_stats_raw", start_offset=2, delay=timedelta(hours=5))
    write_messages(spark, first + last + [first[0]], d)
    return d


def test_last_arrival_wins(spark, raw_dir):
    videos = {r.video_id: r for r in S.videos_upsert(spark, raw_dir).collect()}
    assert videos["v1"].title == "Older"
    assert "v2" not in videos


def test_snapshot_without_url_reaches_history_and_channels(spark, raw_dir):
    history = S.video_history_append(spark, raw_dir).collect()
    assert sorted(r.video_id for r in history) == ["v1", "v1", "v2"]
    channels = {r.channel_id: r for r in S.channels_upsert(spark, raw_dir).collect()}
    assert set(channels) == {"c1", "c2"}


def test_stream_ingest_equals_batch(spark, raw_dir, tmp_path):
    streamed = S.ingest_fanout(spark, raw_dir, str(tmp_path / "store"))
    batch = S.current_videos(spark, raw_dir)
    def key(r):
        return (r.video_id, r.title, r.last_updated)

    assert sorted(map(key, streamed.collect())) == sorted(map(key, batch.collect()))
