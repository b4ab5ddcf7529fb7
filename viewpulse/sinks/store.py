"""The videos, channels, video_history and rejects tables of the store ingest.

videos and channels are keyed by id and resolved by arrival order on read, so each
write only adds its batch's own winners; video_history is appended, partitioned by
date (and by batch, so a replayed batch replaces its own files and nothing else).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.operators import state
from viewpulse.schemas import SNAPSHOT_FIELDS, STATISTICS_DDL
from viewpulse.sinks.batches import read_batches, write_batch

ARRIVAL_DDL = "struct<broker_timestamp:timestamp,partition:int,offset:bigint>"
VIDEOS_DDL = ", ".join(
    [f"`{n}` {t}" for n, t in SNAPSHOT_FIELDS[:-1]] + ["last_updated timestamp", f"_arrival {ARRIVAL_DDL}"]
)
CHANNELS_DDL = (
    "channel_id string, title string, subscriber_count bigint, video_count bigint, view_count bigint, "
    f"last_updated timestamp, _arrival {ARRIVAL_DDL}"
)
HISTORY_DDL = f"video_id string, timestamp timestamp, statistics {STATISTICS_DDL}, date date, partition int, offset bigint"
REJECTS_DDL = "topic string, partition int, offset bigint, timestamp timestamp, value binary, reason string"


def write_videos(decoded: DataFrame, path: str, batch_id: int) -> None:
    """Upsert a batch of decoded snapshots into the videos table."""
    write_batch(state.last_arrival(state.video_candidates(decoded), "video_id"), path, batch_id)

def write_channels(decoded: DataFrame, path: str, batch_id: int) -> None:
    """Upsert a batch of decoded snapshots into the channels table."""
    write_batch(state.last_arrival(state.channel_candidates(decoded), "channel_id"), path, batch_id)

def append_history(decoded: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch's history rows, partitioned by date."""
    write_batch(state.video_history_rows(decoded, position=True), path, batch_id, partition_by=["date"])

def write_rejects(rejected: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's undecodable messages with their reason."""
    write_batch(rejected, path, batch_id)

def read_videos(spark: SparkSession, path: str) -> DataFrame:
    """Current videos table, one row per video_id."""
    rows = read_batches(spark, path, VIDEOS_DDL).drop("batch_id")
    return state.last_arrival(rows, "video_id").select(*state.VIDEO_COLUMNS)

def read_channels(spark: SparkSession, path: str) -> DataFrame:
    """Current channels table, one row per channel_id."""
    rows = read_batches(spark, path, CHANNELS_DDL).drop("batch_id")
    return state.last_arrival(rows, "channel_id").select(*state.CHANNEL_COLUMNS)

def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The video_history table, one row per message (date-partitioned, so date filters prune files)."""
    return read_batches(spark, path, HISTORY_DDL).drop("batch_id").distinct().select(*state.HISTORY_COLUMNS)

def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Stored undecodable messages, one row per message."""
    return read_batches(spark, path, REJECTS_DDL).drop("batch_id").distinct()


def compact_keyed(spark: SparkSession, path: str, new_path: str, *, table: str) -> str:
    """Rewrite the current rows of the ``videos`` or ``channels`` table into ``new_path``."""
    ddl, key = (VIDEOS_DDL, "video_id") if table == "videos" else (CHANNELS_DDL, "channel_id")
    rows = read_batches(spark, path, ddl).drop("batch_id")
    write_batch(state.last_arrival(rows, key), new_path, 0)
    return new_path
