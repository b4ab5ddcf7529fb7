"""Consecutive-snapshot growth and trending videos against brute-force equivalents."""

import os
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from tests.builders import message_rows, snapshot, write_messages
from viewpulse.plans import analytics as A
from viewpulse.plans import dashboard as D
from viewpulse.plans import store as S


def _brute_force_growth(history: pd.DataFrame) -> list:
    """Sort each video's snapshots and difference each with the one before."""
    out = []
    for vid, g in history.groupby("video_id"):
        g = g.sort_values(["timestamp", "view_count", "like_count", "comment_count"]).reset_index(drop=True)
        for i, row in g.iterrows():
            if i == 0:
                out.append((vid, row.timestamp, None, None))
            else:
                prev = g.iloc[i - 1]
                delta = None if pd.isna(row.view_count) or pd.isna(prev.view_count) else int(row.view_count - prev.view_count)
                out.append((vid, row.timestamp, prev.timestamp, delta))
    return out


def _key(t):
    return tuple((0, "") if v is None else (1, str(v)) for v in t)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_history_growth_matches_brute_force(spark, data):
    d = os.path.join(os.environ["TEST_DATA_DIR"], data)
    got_df = S.video_history_growth(spark, d).toPandas()
    hist = S.video_history_append(spark, d).selectExpr(
        "video_id", "timestamp", "statistics.view_count", "statistics.like_count", "statistics.comment_count"
    ).toPandas()
    got = [
        (r.video_id, r.timestamp, None if pd.isna(r.previous_timestamp) else r.previous_timestamp,
         None if pd.isna(r.views_delta) else int(r.views_delta))
        for r in got_df.itertuples()
    ]
    assert sorted(got, key=_key) == sorted(_brute_force_growth(hist), key=_key)


def test_history_growth_across_buckets(spark, tmp_path):
    # Made-up snapshots of one video spread over three hours, one of them landed twice.
    snaps = [
        snapshot("v", "T", "c", "C", "2024-01-01T00:00:00Z", v, 1, 1, f"2024-01-01T{h}")
        for v, h in [(10, "10:10:00"), (15, "10:50:00"), (40, "12:05:00"), (30, "12:30:00")]
    ]
    rows = message_rows(snaps, topic="video_stats_raw")
    write_messages(spark, rows + [rows[2]], str(tmp_path))
    got = sorted((r.timestamp, r.views_delta, r.elapsed_seconds) for r in S.video_history_growth(spark, str(tmp_path)).collect())
    assert [g[1] for g in got] == [None, 5, 25, -10]
    assert got[2][2] == pytest.approx(75 * 60)


def test_trending_videos_sum_growth_in_lookback(spark, sf001):
    as_of = datetime(2026, 3, 31, tzinfo=timezone.utc)
    top = D.trending_videos(spark, sf001, as_of=as_of).toPandas()
    rows = A.video_hourly(spark, sf001).toPandas()
    lo = pd.Timestamp(as_of - timedelta(hours=24)).tz_localize(None)
    hi = pd.Timestamp(as_of).tz_localize(None)
    inside = rows[(rows.window_start >= lo) & (rows.window_end <= hi) & rows.video_id.notna()]
    sums = inside.groupby("video_id").views_growth.sum().reset_index()
    sums = sums.sort_values(["views_growth", "video_id"], ascending=[False, True]).head(10)
    assert top.video_id.tolist() == sums.video_id.tolist()
    assert top.views_growth.tolist() == sums.views_growth.tolist()
    assert top["rank"].tolist() == list(range(1, len(top) + 1))
