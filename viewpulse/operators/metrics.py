"""Hourly video and channel metrics over flat snapshots (batch or streaming).

Growth is max minus min of the cumulative counters inside one window, so it is
never negative and is 0 for a single snapshot; it is null where it exceeds 64 bits.  All aggregates are algebraic
(max, min, avg, count), so Spark combines them map-side before the shuffle and
a video holding a large share of the snapshots costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.config import WINDOW

VIDEO_KEYS = ["video_id", "title", "channel_id", "channel_title", "publish_date"]
CHANNEL_KEYS = ["channel_id", "channel_title", "publish_date"]
LATEST_EVENT = "latest_event"


def tumbling_windows(flat: DataFrame, window: str = WINDOW) -> DataFrame:
    """Add epoch-aligned ``[window_start, window_end)`` bounds; rows without event time are left out."""
    w = F.window("event_timestamp", window)
    return (
        flat.where(F.col("event_timestamp").isNotNull())
        .withColumn("_w", w)
        .withColumn("window_start", F.col("_w.start"))
        .withColumn("window_end", F.col("_w.end"))
        .drop("_w")
    )


def _windowed_agg(flat: DataFrame, keys: list[str], aggs: list, window: str) -> DataFrame:
    grouped = (
        flat.where(F.col("event_timestamp").isNotNull())
        .groupBy(F.window("event_timestamp", window).alias("window"), *keys)
        .agg(*aggs, F.max("event_timestamp").alias(LATEST_EVENT))
    )
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *keys,
        *[c for c in grouped.columns if c not in ("window", *keys)],
    )


def video_hourly(flat: DataFrame, window: str = WINDOW, *, keep_latest: bool = False) -> DataFrame:
    """Per window and video group: growth, totals, mean engagement and snapshot count.

    ``keep_latest`` keeps ``latest_event`` (the newest snapshot time of the group),
    which the document sinks use to pick a winner among groups sharing an id.
    """
    aggs = []
    for metric, counter in (("views", "view_count"), ("likes", "like_count"), ("comments", "comment_count")):
        aggs.append(F.try_subtract(F.max(counter), F.min(counter)).alias(f"{metric}_growth"))
    for metric, counter in (("views", "view_count"), ("likes", "like_count"), ("comments", "comment_count")):
        aggs.append(F.max(counter).alias(f"total_{metric}"))
    aggs += [F.avg("engagement_ratio").alias("engagement_rate"), F.count("video_id").alias("data_points")]
    out = _windowed_agg(flat, VIDEO_KEYS, aggs, window)
    return out if keep_latest else out.drop(LATEST_EVENT)


def channel_hourly(
    flat: DataFrame, window: str = WINDOW, *, by_publish_date: bool = True, keep_latest: bool = False
) -> DataFrame:
    """Per window and channel: mean engagement, likes, views, comments and snapshot count.

    With ``by_publish_date`` (the stored behaviour) a channel's videos of different
    publish dates stay in separate groups; ``False`` gives true per-channel rows.
    ``video_count`` counts snapshots, not distinct videos.
    """
    keys = CHANNEL_KEYS if by_publish_date else CHANNEL_KEYS[:2]
    aggs = [
        F.avg("engagement_ratio").alias("avg_engagement"),
        F.avg("like_count").alias("avg_likes"),
        F.avg("view_count").alias("avg_views"),
        F.avg("comment_count").alias("avg_comments"),
        F.count("video_id").alias("video_count"),
    ]
    out = _windowed_agg(flat, keys, aggs, window)
    return out if keep_latest else out.drop(LATEST_EVENT)


def hourly_rates(video_rows: DataFrame, window_hours: float = 1.0) -> DataFrame:
    """Growth per hour of window length, plus the duplicate ``*_growth_rate`` fields."""
    hours = F.lit(float(window_hours))
    cols = {}
    for metric in ("views", "likes", "comments"):
        cols[f"{metric}_per_hour"] = F.col(f"{metric}_growth").cast("double") / hours
    for metric in ("views", "likes", "comments"):
        cols[f"{metric}_growth_rate"] = F.col(f"{metric}_per_hour")
    return video_rows.withColumns(cols)


def window_hours_of(window: str) -> float:
    """Length of a ``'<n> hour(s)|minute(s)|second(s)|day(s)'`` window in hours."""
    n, unit = window.split()
    unit = unit.rstrip("s").lower()
    per_hour = {"day": 24.0, "hour": 1.0, "minute": 1 / 60, "second": 1 / 3600}[unit]
    return float(n) * per_hour


def channel_daily(flat: DataFrame) -> DataFrame:
    """Per UTC day and channel: videos seen, snapshots, mean engagement and summed growth.

    Growth is taken per video within the day (max minus min) and then summed over the
    channel's videos, so a channel's total is not blurred by differences between videos.
    Both levels are algebraic aggregates, combined map-side before each shuffle.
    """
    rows = flat.where(F.col("event_timestamp").isNotNull()).withColumn("day", F.to_date("event_timestamp"))
    per_video = rows.groupBy("day", "channel_id", "channel_title", "video_id").agg(
        F.count("video_id").alias("_snapshots"),
        F.sum("engagement_ratio").alias("_ratio_sum"),
        F.count("engagement_ratio").alias("_ratio_n"),
        F.try_subtract(F.max("view_count"), F.min("view_count")).alias("_views"),
        F.try_subtract(F.max("like_count"), F.min("like_count")).alias("_likes"),
    )
    return per_video.groupBy("day", "channel_id", "channel_title").agg(
        F.count("video_id").alias("videos"),
        F.sum("_snapshots").alias("snapshots"),
        (F.sum("_ratio_sum") / F.sum("_ratio_n")).alias("avg_engagement"),
        F.try_sum("_views").alias("views_growth"),
        F.try_sum("_likes").alias("likes_growth"),
    )
