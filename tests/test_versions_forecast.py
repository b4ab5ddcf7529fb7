"""Detail histories and forecasts against plain Python over the decoded snapshots."""

import statistics
from datetime import timedelta
from itertools import groupby

from pyspark.sql import functions as F

from tests.builders import message_rows, snapshot, write_messages
from viewpulse.operators.versions import DETAILS
from viewpulse.plans import analytics, common, store

EARLY = "2024-01-01T00:00:00Z"


def versions_plainly(rows):
    """Runs of equal details in each video's snapshots, by going through them in order."""
    rows = sorted((r for r in rows if r.video_id is not None and r.timestamp is not None),
                  key=lambda r: (r.video_id, r.timestamp, r.broker_timestamp, r.partition, r.offset))
    found = []
    for video, snapshots in groupby(rows, key=lambda r: r.video_id):
        runs = [list(run) for _, run in groupby(snapshots, key=lambda r: [r[d] for d in DETAILS])]
        for number, run in enumerate(runs, 1):
            views = [r.statistics.view_count for r in run if r.statistics and r.statistics.view_count is not None]
            until = runs[number][0].timestamp if number < len(runs) else None
            found.append((video, number, *[run[0][d] for d in DETAILS], run[0].timestamp, until, len(run),
                          views[0] if views else None, views[-1] if views else None))
    return found


def check_versions(spark, data_dir):
    want = versions_plainly(common.decoded(spark, data_dir, "video_stats_raw").collect())
    got = sorted(map(tuple, store.video_versions(spark, data_dir).collect()), key=lambda r: r[:2])
    assert got == want
    return got


def test_versions_of_the_sample_videos(spark, sf001):
    assert max(r[1] for r in check_versions(spark, sf001)) > 1


def test_late_returning_and_missing_details(spark, tmp_path):
    """Made-up snapshots: a late one with old details, a return to them, null and reordered tags."""
    def shot(at, title, tags, views, **extra):
        return snapshot("v1", title, "c1", "C", EARLY, views, 1, 1, f"2024-01-0{at}", tags=tags, **extra)

    shots = [shot("1T10:00:00", "A", ["x", "y"], 5), shot("2T10:00:00", "B", ["x", "y"], 7), shot("1T23:00:00", "A", ["x", "y"], 6),
             shot("3T10:00:00", "A", ["x", "y"], None), shot("3T10:00:00", "A", ["y", "x"], 9), shot("3T11:00:00", "A", None, 9),
             shot("3T12:00:00", "A", None, 10), shot("3T12:00:00", "a", None, 11, statistics=None)]
    rows = message_rows(shots, topic="video_stats_raw")
    versions = check_versions(spark, write_messages(spark, rows + rows[:2], str(tmp_path)))
    assert [(v[1], v[9]) for v in versions] == [(1, 2), (2, 1), (3, 1), (4, 1), (5, 2), (6, 1)]


def test_forecasts_halve_the_error_and_know_nothing_later(spark, sf001):
    rows = analytics.forecast_views(spark, sf001).collect()
    tested = [r for r in rows if r.predicted_views is not None]
    error = statistics.median(abs(r.predicted_views - r.last_views) for r in tested)
    assert error <= statistics.median(abs(r.known_views - r.last_views) for r in tested) / 2 + 1
    assert all(r.forecast_views >= 0 for r in rows)

    points = {}
    for r in common.flat(spark, sf001).where("video_id is not null and event_timestamp is not null and view_count is not null").collect():
        points.setdefault(r.video_id, {}).setdefault(r.event_timestamp, []).append(r.view_count)
    for r in rows:
        times = sorted(points.pop(r.video_id))
        known = [t for t in times if t <= times[-1] - timedelta(hours=1)]
        assert r.last_time == times[-1] and (r.predicted_views is None) == (len(known) < 2) and (r.known_views is None) == (not known)
    assert not points


def test_forecast_goes_on_at_the_recent_rate(spark, tmp_path):
    """Made-up counts: 10 views an hour, a single snapshot, and a count that falls below zero."""
    shots = [snapshot("steady", "T", "c", "C", EARLY, 10 * h, 1, 1, f"2024-01-01T{h:02d}:00:00") for h in range(10)]
    shots += [snapshot("single", "T", "c", "C", EARLY, 5, 1, 1, "2024-01-01T01:00:00")]
    shots += [snapshot("falling", "T", "c", "C", EARLY, v, 1, 1, f"2024-01-01T0{h}:00:00") for h, v in enumerate([100, 10])]
    data = write_messages(spark, message_rows(shots), str(tmp_path))
    got = {r.video_id: r for r in analytics.forecast_views(spark, data).collect()}
    assert (got["steady"].forecast_views, got["steady"].predicted_views, got["steady"].known_views) == (100.0, 90.0, 80)
    assert (got["single"].forecast_views, got["single"].predicted_views, got["single"].known_views) == (5.0, None, None)
    assert (got["falling"].forecast_views, got["falling"].predicted_views, got["falling"].known_views) == (0.0, None, 100)


def test_topics_agree_after_gaps_are_closed(spark, sf001, tmp_path):
    first = store.reconcile_topics(spark, sf001, str(tmp_path)).collect()
    holders = {}
    for r in common.messages(spark, sf001).where(F.col("topic").startswith("video_stats")).distinct().collect():
        holders.setdefault(bytes(r.value), {}).setdefault(r.topic, []).append((r.partition, r.offset))
    want = {(*min(p), len(p)) for topics in holders.values() if len(topics) == 1 for p in topics.values()}
    assert want and {(r.partition, r.offset, r.copies) for r in first} == want and len(first) == len(want)
    sent = spark.read.parquet(f"{tmp_path}/sent").collect()
    assert len(sent) == len(first) and all(r.topic not in holders[bytes(r.value)] for r in sent)
    assert store.reconcile_topics(spark, sf001, str(tmp_path)).count() == 0
