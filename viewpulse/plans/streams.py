"""Streaming jobs over the landed message table (or a folder of message files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.timestamps import iso_seconds
from viewpulse.operators import metrics as m
from viewpulse.operators import quality as q

from viewpulse.plans import common
from viewpulse.plans.analytics import FLAT_SNAPSHOTS_SQL
from viewpulse.session import run_dir, table_path, use_utc
from viewpulse.sinks import analytics as sink
from viewpulse.sinks.batches import latest_per_key, read_batches
from viewpulse.sources.messages import stream_messages
from viewpulse.streaming import analytics as sa
from viewpulse.streaming import live
from viewpulse.streaming.control import await_all, stop_after_batches


def _source(spark, data_dir, messages_path, max_files_per_trigger):
    use_utc(spark)
    return stream_messages(
        spark, messages_path or table_path(data_dir, "snapshot_messages"), max_files_per_trigger=max_files_per_trigger
    )


def run_analytics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, messages_path: str | None = None,
    max_files_per_trigger: int | None = None, jobs: tuple[str, ...] = ("video_hourly", "channel_hourly"),
) -> sa.AnalyticsLayout:
    """Run the hourly analytics jobs concurrently until the available messages are consumed."""
    layout = sa.AnalyticsLayout(out_dir or run_dir(spark, "analytics"))
    landed = _source(spark, data_dir, messages_path, max_files_per_trigger)
    queries = {"messages": sa.start_decoded_messages(landed, layout.messages, layout.checkpoint("messages"))}
    await_all(list(queries.values()))
    queries["rejects"] = sa.start_rejects(sa.stream_decoded(spark, layout.messages), layout)
    for job in jobs:
        start = sa.start_video_hourly if job == "video_hourly" else sa.start_channel_hourly
        queries[job] = start(sa.stream_decoded(spark, layout.messages), layout)
    await_all(list(queries.values()))
    sa.progress_rows(spark, queries).write.mode("append").parquet(f"{layout.base}/_progress")
    return layout


def stream_video_hourly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming video job over the whole topic; returns the video_analytics table."""
    layout = run_analytics(spark, data_dir, out_dir, jobs=("video_hourly",))
    return sink.read_video_analytics(spark, layout.video_analytics)


def stream_channel_hourly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming channel job, run beside the video job; returns the channel_analytics table."""
    layout = run_analytics(spark, data_dir, out_dir)
    return sink.read_channel_analytics(spark, layout.channel_analytics)


def stream_watermark(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshots accepted per one-hour window behind the one-hour watermark."""
    base = out_dir or run_dir(spark, "watermark")
    landed = _source(spark, data_dir, None, None)
    await_all([sa.start_decoded_messages(landed, f"{base}/decoded_messages", f"{base}/_checkpoints/decoded/messages")])
    q = sa.start_window_counts(sa.stream_decoded(spark, f"{base}/decoded_messages"), base)
    await_all([q])
    sa.progress_rows(spark, {"window_counts": q}).write.mode("append").parquet(f"{base}/_progress")
    rows = read_batches(spark, f"{base}/window_counts", "window_start timestamp, window_end timestamp, rows bigint, latest_event timestamp")
    return latest_per_key(rows, ["window_start"], ["batch_id"]).select("window_start", "window_end", "rows")


def run_live(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, messages_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> live.LiveLayout:
    """Run the standing analytics job until the available messages are used up.

    A later run on the same ``out_dir`` takes up what has arrived since.  To keep the job
    running, start it with :func:`viewpulse.streaming.live.start_live`.
    """
    layout = live.LiveLayout(out_dir or run_dir(spark, "live_analytics"))
    await_all([live.start_live(_source(spark, data_dir, messages_path, max_files_per_trigger), layout, every=None)])
    return layout


def live_analytics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both hourly analytics tables as the standing job keeps them, without what came too late."""
    return live.live_documents(spark, run_live(spark, data_dir, out_dir))


def stream_dropped_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The snapshots that came too late for the hourly tables, per job and trigger."""
    return live.dropped_rows(spark, run_live(spark, data_dir, out_dir))


def correct_late_hours(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count late snapshots after all; the documents this concerns, before and after."""
    return live.correct_late_hours(spark, run_live(spark, data_dir, out_dir), run_dir(spark, "late_corrections"))


def resume_analytics(
    spark: SparkSession, messages_path: str, out_dir: str, *, max_files_per_trigger: int = 1, stops: int = 3
) -> sa.AnalyticsLayout:
    """Run both analytics jobs over a folder of message files, stopping and restarting them.

    Every restart continues from each job's own checkpoint, with its aggregation state and
    watermark; a last run consumes the rest.
    """
    use_utc(spark)
    layout = sa.AnalyticsLayout(out_dir)
    cont = {"processingTime": "0 seconds"}
    for _ in range(stops):
        landed = stream_messages(spark, messages_path, max_files_per_trigger=max_files_per_trigger)
        stop_after_batches(sa.start_decoded_messages(landed, layout.messages, layout.checkpoint("messages"), trigger=cont), 1)
        queries = [
            sa.start_video_hourly(sa.stream_decoded(spark, layout.messages), layout, trigger=cont),
            sa.start_channel_hourly(sa.stream_decoded(spark, layout.messages), layout, trigger=cont),
        ]
        for q in queries:
            stop_after_batches(q, 1)
    run_analytics(spark, "", out_dir, messages_path=messages_path, max_files_per_trigger=max_files_per_trigger)
    return layout


def feed_stats_collections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed video_stats and channel_stats from the hourly job's output, validating on write."""
    base = out_dir or run_dir(spark, "stats_collections")
    flat = common.flat(spark, data_dir).persist()
    video_rows = flat.select(
        "video_id", "title", "channel_id", "channel_title", "publish_date", "view_count", "like_count",
        iso_seconds(F.col("event_timestamp")).alias("timestamp"),
    )
    checked_videos = q.validate_video_stats(video_rows)
    channel_rows = m.channel_hourly(flat).select(
        "channel_id", "channel_title", "avg_engagement", "avg_likes", "avg_views", "video_count",
        iso_seconds(F.col("window_start")).alias("window_start"), iso_seconds(F.col("window_end")).alias("window_end"),
        iso_seconds(F.col("window_end")).alias("timestamp"),
    )
    checked_channels = q.validate_channel_stats(channel_rows)
    checked_videos.where("valid").drop("valid", "errors").write.mode("append").parquet(f"{base}/video_stats.parquet")
    checked_videos.where("not valid").write.mode("append").parquet(f"{base}/video_stats_rejects")
    checked_channels.where("valid").drop("valid", "errors").write.mode("append").parquet(f"{base}/channel_stats.parquet")
    checked_channels.where("not valid").write.mode("append").parquet(f"{base}/channel_stats_rejects")
    flat.unpersist()
    return checked_videos.drop("errors")


# DuckDB SQL: the video_stats rows fed from the flat snapshots, with validity.
def _feed_sql() -> str:
    return f"""
SELECT video_id, title, channel_id, channel_title, publish_date, view_count, like_count,
       strftime(event_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS "timestamp",
       video_id IS NOT NULL AND title IS NOT NULL AND channel_id IS NOT NULL AND channel_title IS NOT NULL
         AND publish_date IS NOT NULL AND event_timestamp IS NOT NULL
         AND coalesce(view_count >= 0, true) AND coalesce(like_count >= 0, true) AS valid
FROM ({FLAT_SNAPSHOTS_SQL}) f
"""


FEED_STATS_COLLECTIONS_SQL = _feed_sql()

# With the whole table in one trigger nothing is late: snapshots accepted per window.
STREAM_WATERMARK_SQL = f"""
SELECT time_bucket(INTERVAL 1 hour, event_timestamp) AS window_start,
       time_bucket(INTERVAL 1 hour, event_timestamp) + INTERVAL 1 hour AS window_end,
       count(*) AS "rows"
FROM ({FLAT_SNAPSHOTS_SQL}) f WHERE event_timestamp IS NOT NULL
GROUP BY ALL
"""
