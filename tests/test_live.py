"""The standing analytics job: late rows, messages that arrive after its start, restarts and corrections."""

import time
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from viewpulse.operators.metrics import tumbling_windows
from viewpulse.plans import analytics, common, streams
from viewpulse.sinks import analytics as sink
from viewpulse.sources.messages import stream_messages
from viewpulse.streaming import live
from viewpulse.streaming.control import await_all


def slices(spark, data_dir):
    """The message table cut by broker day, oldest first."""
    msgs = spark.read.parquet(f"{data_dir}/snapshot_messages.parquet")
    days = [r[0] for r in msgs.select(F.to_date("timestamp").alias("day")).distinct().sort("day").collect()]
    third = len(days) // 3
    return [msgs.where(F.to_date("timestamp").isin(part)) for part in (days[:third], days[third : 2 * third], days[2 * third :])]


def late_rows(spark, data_dir):
    """The rows that the watermark must drop, worked out day by day over the collected snapshots."""
    flat = tumbling_windows(common.flat(spark, data_dir)).select("partition", "offset", "event_timestamp", "window_end")
    broker = common.messages(spark, data_dir).select("topic", "partition", "offset", "timestamp").distinct()
    rows = flat.join(broker.where("topic = 'video_stats_processing'"), ["partition", "offset"]).collect()
    newest, dropped = None, set()
    for day in sorted({r.timestamp.date() for r in rows}):
        today = [r for r in rows if r.timestamp.date() == day]
        if newest:
            dropped |= {(r.partition, r.offset) for r in today if r.window_end <= newest - timedelta(hours=1)}
        newest = max([r.event_timestamp for r in today] + ([newest] if newest else []))
    return dropped


@pytest.fixture(scope="module")
def finished(spark, sf001, tmp_path_factory):
    """The job run over files that land one by one, the second while it runs, the third after a restart."""
    base = tmp_path_factory.mktemp("live")
    landed, layout = str(base / "landed"), live.LiveLayout(str(base / "tables"))
    first, second, third = slices(spark, sf001)
    first.coalesce(2).write.mode("append").parquet(landed)
    query = live.start_live(stream_messages(spark, landed), layout, every="0 seconds")
    query.processAllAvailable()
    second.coalesce(1).write.mode("append").parquet(landed)
    time.sleep(0.5)
    query.processAllAvailable()
    query.stop()
    third.coalesce(1).write.mode("append").parquet(landed)
    await_all([live.start_live(stream_messages(spark, landed), layout, every=None)])
    return layout


def as_rows(df, columns=None):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def test_dropped_rows_follow_the_watermark_of_earlier_days(spark, sf001, finished):
    want = late_rows(spark, sf001)
    rows = live.dropped_rows(spark, finished).collect()
    assert want and {(r.partition, r.offset) for r in rows} == want
    assert len(rows) == 2 * len(want) and {r.job for r in rows} == {"video", "channel"}
    assert all(r.window_end <= r.watermark <= r.trigger_start + timedelta(days=1) for r in rows)


def test_files_restarts_and_one_run_give_the_same_tables(spark, sf001, finished):
    assert as_rows(streams.live_analytics(spark, sf001)) == as_rows(live.live_documents(spark, finished))


def test_kept_rows_are_counted_and_dropped_ones_are_not(spark, sf001, finished):
    flat = common.flat(spark, sf001)
    kept = flat.join(live.dropped_rows(spark, finished), ["partition", "offset"], "left_anti")
    want = analytics.video_docs(kept, F.lit("2024-01-01").cast("timestamp"))
    got = sink.read_video_analytics(spark, finished.table("video_analytics"))
    columns = [c for c in got.columns if c != "timestamp"]
    assert as_rows(got, columns) == as_rows(want, columns)
    want = analytics.channel_docs(kept, F.lit("2024-01-01").cast("timestamp"))
    got = sink.read_channel_analytics(spark, finished.table("channel_analytics"))
    columns = [c for c in got.columns if c != "timestamp"]
    assert as_rows(got, columns) == as_rows(want, columns)


def test_undecodable_messages_are_set_aside(spark, finished):
    assert all(r.reason in ("utf8", "json") and r.value is not None for r in spark.read.parquet(finished.table("rejects")).collect())


def test_corrections_lead_to_the_tables_of_a_backfill(spark, sf001, finished, tmp_path):
    changes = live.correct_late_hours(spark, finished, str(tmp_path / "1")).collect()
    assert changes and all(r.dropped > 0 and r.is_new == (r.old_views is None and r.old_engagement is None) for r in changes)
    want = analytics.backfill_analytics(spark, sf001)
    got = sink.read_video_analytics(spark, finished.table("video_analytics"))
    columns = [c for c in got.columns if c != "timestamp"]
    assert as_rows(got, columns) == as_rows(want, columns)
    again = live.correct_late_hours(spark, finished, str(tmp_path / "2")).collect()
    assert len(again) == len(changes) and all(r.old_views == r.views and r.old_engagement == r.engagement and not r.is_new for r in again)
