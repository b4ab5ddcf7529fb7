"""Current-state and history tables fed from raw-topic snapshots.

Arrival order is ``(broker timestamp, partition, offset)``.  The latest arrival per
key is chosen with ``max_by``, which Spark aggregates partially on each executor,
so a video or channel holding a large share of all snapshots never lands whole in
one task.  Copies of a message share their arrival position and content, so they
need no removal before ``max_by``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.schemas import SNAPSHOT_NAMES

ARRIVAL = ["broker_timestamp", "partition", "offset"]
CHANNEL_FIELDS = ["id", "title", "subscriber_count", "video_count", "view_count"]
VIDEO_COLUMNS = [*SNAPSHOT_NAMES[:-1], "last_updated"]
CHANNEL_COLUMNS = ["channel_id", "title", "subscriber_count", "video_count", "view_count", "last_updated"]
HISTORY_COLUMNS = ["video_id", "timestamp", "statistics", "date"]


def arrival(df: DataFrame):
    """The arrival-order key of a decoded snapshot."""
    return F.struct(*[F.col(c) for c in ARRIVAL])


def video_candidates(decoded: DataFrame) -> DataFrame:
    """Snapshots with all 21 fields present and non-null, shaped as videos rows plus arrival."""
    complete = None
    for name in SNAPSHOT_NAMES:
        cond = F.col(name).isNotNull()
        complete = cond if complete is None else complete & cond
    return decoded.where(complete).select(
        *SNAPSHOT_NAMES[:-1], F.col("timestamp").alias("last_updated"), arrival(decoded).alias("_arrival")
    )


def channel_candidates(decoded: DataFrame) -> DataFrame:
    """Snapshots whose channel part and timestamp are complete, as channels rows plus arrival."""
    cond = F.col("channel_info").isNotNull() & F.col("timestamp").isNotNull()
    for f in CHANNEL_FIELDS:
        cond = cond & F.col(f"channel_info.{f}").isNotNull()
    return decoded.where(cond).select(
        F.col("channel_info.id").alias("channel_id"),
        F.col("channel_info.title").alias("title"),
        F.col("channel_info.subscriber_count").alias("subscriber_count"),
        F.col("channel_info.video_count").alias("video_count"),
        F.col("channel_info.view_count").alias("view_count"),
        F.col("timestamp").alias("last_updated"),
        arrival(decoded).alias("_arrival"),
    )


def last_arrival(rows: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``_arrival``; keeps ``_arrival``."""
    payload = [c for c in rows.columns if c != key]
    won = rows.groupBy(key).agg(F.max_by(F.struct(*payload), F.col("_arrival")).alias("_w"))
    return won.select(key, "_w.*")


def videos_upsert(decoded: DataFrame) -> DataFrame:
    """The videos table: last-arriving complete snapshot per video_id (last arrival wins)."""
    return last_arrival(video_candidates(decoded), "video_id").select(*VIDEO_COLUMNS)


def channels_upsert(decoded: DataFrame) -> DataFrame:
    """The channels table: channel part of the last-arriving candidate per channel_id."""
    return last_arrival(channel_candidates(decoded), "channel_id").select(*CHANNEL_COLUMNS)


def video_history_rows(decoded: DataFrame, position: bool = False) -> DataFrame:
    """History rows (video_id, timestamp, statistics, date) of snapshots with those fields.

    With ``position`` they keep the message's partition and offset.
    """
    return decoded.where(
        F.col("video_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("statistics").isNotNull()
    ).select("video_id", "timestamp", "statistics", F.to_date("timestamp").alias("date"), *(["partition", "offset"] if position else []))
