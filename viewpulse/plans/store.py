"""Store jobs over the raw topic: current-state tables, history and the streaming ingest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.config import PROCESSING_TOPIC, RAW_TOPIC
from viewpulse.operators import state, versions
from viewpulse.operators.decode import decode_snapshots
from viewpulse.operators.reconcile import topic_gaps
from viewpulse.operators.series import snapshot_growth
from viewpulse.plans import common
from viewpulse.schemas import SNAPSHOT_NAMES
from viewpulse.session import run_dir, table_path, use_utc
from viewpulse.sinks import store
from viewpulse.sinks.batches import BATCH_COL, job_batch_id, read_batches, write_batch
from viewpulse.sinks.messages import publish_to_kafka
from viewpulse.sources.messages import snapshot_source as pick_topic
from viewpulse.sources.messages import of_topic, stream_messages
from viewpulse.streaming.control import stop_after_batches
from viewpulse.streaming.ingest import StoreLayout, run_ingest, start_ingest

HISTORY_FIELDS = ["video_id", "statistics", "timestamp"]


def _decoded_raw(spark: SparkSession, data_dir: str, dedupe: bool, fields: Sequence[str] = SNAPSHOT_NAMES) -> DataFrame:
    return decode_snapshots(of_topic(common.messages(spark, data_dir), RAW_TOPIC), fields=fields, dedupe=dedupe)


def snapshot_source(
    spark: SparkSession, data_dir: str, topic: str = PROCESSING_TOPIC, out_dir: str | None = None
) -> DataFrame:
    """Stream one topic from the earliest position into a message table; return that table.

    Progress is kept in a checkpoint beside the output, so a rerun only adds new messages.
    """
    use_utc(spark)
    base = out_dir or run_dir(spark, "snapshot_source")
    stream = pick_topic(stream_messages(spark, table_path(data_dir, "snapshot_messages")), topic)
    q = (
        stream.writeStream.format("parquet")
        .option("path", f"{base}/messages")
        .option("checkpointLocation", f"{base}/_checkpoints/source")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{base}/messages")


def videos_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert raw-topic snapshots into the videos table; return the table."""
    path = table_dir or run_dir(spark, "videos")
    store.write_videos(_decoded_raw(spark, data_dir, dedupe=False), path, job_batch_id())
    return store.read_videos(spark, path)


def channels_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the channel part of raw-topic snapshots into the channels table; return the table."""
    path = table_dir or run_dir(spark, "channels")
    store.write_channels(_decoded_raw(spark, data_dir, dedupe=False, fields=["channel_info", "timestamp"]), path, job_batch_id())
    return store.read_channels(spark, path)


def video_history_append(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append raw-topic counters to video_history (partitioned by date); return the table."""
    path = table_dir or run_dir(spark, "video_history")
    store.append_history(_decoded_raw(spark, data_dir, dedupe=True, fields=HISTORY_FIELDS), path, job_batch_id())
    return store.read_history(spark, path)


def current_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The videos table computed directly in one batch, without writing it."""
    return state.videos_upsert(_decoded_raw(spark, data_dir, dedupe=False))


def ingest_fanout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    messages_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the raw topic into videos, channels, video_history and rejects; return videos."""
    use_utc(spark)
    layout = StoreLayout(out_dir or run_dir(spark, "store"))
    src = stream_messages(
        spark, messages_path or table_path(data_dir, "snapshot_messages"), max_files_per_trigger=max_files_per_trigger
    )
    run_ingest(spark, src, layout)
    return store.read_videos(spark, layout.videos)


def resume_ingest(
    spark: SparkSession, messages_path: str, out_dir: str, *, max_files_per_trigger: int = 1, stops: int = 3
) -> DataFrame:
    """Run the ingest over a folder of message files, stopping and restarting it ``stops`` times.

    Each run is stopped after one more micro-batch has completed (the stop may also
    interrupt the next batch midway); every restart continues from the progress stored
    in ``out_dir``.  A last run consumes the rest.  Returns the final video_history table.
    """
    use_utc(spark)
    layout = StoreLayout(out_dir)
    for _ in range(stops):
        src = stream_messages(spark, messages_path, max_files_per_trigger=max_files_per_trigger)
        q = start_ingest(src, layout, available_now=False, processing_time="0 seconds")
        stop_after_batches(q, 1)
    src = stream_messages(spark, messages_path, max_files_per_trigger=max_files_per_trigger)
    run_ingest(spark, src, layout)
    return store.read_history(spark, layout.history)


def video_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each video's editable details, with validity times and views."""
    return versions.video_versions(_decoded_raw(spark, data_dir, dedupe=True, fields=versions.VERSION_FIELDS))


def reconcile_topics(spark: SparkSession, data_dir: str, out_dir: str | None = None, kafka_servers: str | None = None) -> DataFrame:
    """Send each snapshot that reached only one of the two topics to the other; return these gaps.

    What was sent lands under ``out_dir``, where the next run takes it into account.  A run
    that fails before it has sent everything leaves gaps, which the next run finds and closes.
    """
    base = out_dir or run_dir(spark, "reconciled_topics")
    gaps = topic_gaps(common.messages(spark, data_dir), read_batches(spark, f"{base}/sent", "topic string, value binary"))
    batch_id = job_batch_id()
    write_batch(gaps, f"{base}/gaps", batch_id)
    found = read_batches(spark, f"{base}/gaps", gaps.schema).where(F.col(BATCH_COL) == batch_id)
    messages = found.select(F.col("missing_topic").alias("topic"), "value")
    if kafka_servers:
        publish_to_kafka(messages, kafka_servers)
    write_batch(messages, f"{base}/sent", batch_id)
    return found.drop("value", BATCH_COL)


def video_history_growth(spark: SparkSession, data_dir: str, bucket: str = "1 hour") -> DataFrame:
    """Change of each video's counters since its previous raw-topic snapshot."""
    return snapshot_growth(state.video_history_rows(_decoded_raw(spark, data_dir, dedupe=True, fields=HISTORY_FIELDS)), bucket)


# DuckDB SQL for the flat store outputs.
SNAPSHOT_SOURCE_SQL = """
SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value
FROM snapshot_messages WHERE topic = 'video_stats_processing'
"""

CHANNELS_UPSERT_SQL = r"""
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM snapshot_messages WHERE topic = 'video_stats_raw'
), t AS (
  SELECT "partition", "offset", "timestamp" AS broker_timestamp, try(decode(value)) AS s FROM m
), c AS (
  SELECT "partition", "offset", broker_timestamp,
    s->>'$.channel_info.id' AS channel_id, s->>'$.channel_info.title' AS title,
    CASE WHEN json_type(s, '$.channel_info.subscriber_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s->>'$.channel_info.subscriber_count' AS BIGINT) END AS subscriber_count,
    CASE WHEN json_type(s, '$.channel_info.video_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s->>'$.channel_info.video_count' AS BIGINT) END AS video_count,
    CASE WHEN json_type(s, '$.channel_info.view_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s->>'$.channel_info.view_count' AS BIGINT) END AS view_count,
    CASE WHEN json_type(s, '$.timestamp') = 'VARCHAR'
          AND regexp_full_match(s->>'$.timestamp', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
         THEN TRY_CAST(rtrim(s->>'$.timestamp', 'Z') AS TIMESTAMP) END AS last_updated
  FROM t WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' AND json_type(s, '$.channel_info') = 'OBJECT'
)
SELECT channel_id, title, subscriber_count, video_count, view_count, last_updated FROM c
WHERE channel_id IS NOT NULL AND title IS NOT NULL AND subscriber_count IS NOT NULL AND video_count IS NOT NULL
  AND view_count IS NOT NULL AND last_updated IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY broker_timestamp DESC, "partition" DESC, "offset" DESC) = 1
"""

VIDEO_HISTORY_GROWTH_SQL = r"""
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM snapshot_messages WHERE topic = 'video_stats_raw'
), t AS (SELECT try(decode(value)) AS s FROM m),
h AS (
  SELECT s->>'$.video_id' AS video_id,
    CASE WHEN json_type(s, '$.timestamp') = 'VARCHAR'
          AND regexp_full_match(s->>'$.timestamp', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
         THEN TRY_CAST(rtrim(s->>'$.timestamp', 'Z') AS TIMESTAMP) END AS "timestamp",
    CASE WHEN json_type(s, '$.statistics.view_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s->>'$.statistics.view_count' AS BIGINT) END AS view_count,
    CASE WHEN json_type(s, '$.statistics.like_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s->>'$.statistics.like_count' AS BIGINT) END AS like_count,
    CASE WHEN json_type(s, '$.statistics.comment_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s->>'$.statistics.comment_count' AS BIGINT) END AS comment_count
  FROM t WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' AND json_type(s, '$.statistics') = 'OBJECT'
), p AS (
  SELECT *, lag(struct_pack("timestamp", view_count, like_count, comment_count)) OVER (
      PARTITION BY video_id ORDER BY "timestamp", view_count, like_count, comment_count) AS prev
  FROM h WHERE video_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT video_id, "timestamp", prev."timestamp" AS previous_timestamp,
       view_count - prev.view_count AS views_delta, like_count - prev.like_count AS likes_delta,
       comment_count - prev.comment_count AS comments_delta,
       (epoch_us("timestamp") - epoch_us(prev."timestamp")) / 1000000.0 AS elapsed_seconds,
       CASE WHEN epoch_us("timestamp") > epoch_us(prev."timestamp")
            THEN (view_count - prev.view_count) / ((epoch_us("timestamp") - epoch_us(prev."timestamp")) / 1000000.0 / 3600.0) END AS views_per_hour
FROM p
"""
