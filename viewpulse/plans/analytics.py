"""Hourly analytics jobs over the processing topic."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.config import DEFAULT_AS_OF, DEFAULT_EXCLUDED_TOPICS, PROCESSING_TOPIC, WINDOW
from viewpulse.operators import decode as dec
from viewpulse.operators import documents as docs
from viewpulse.operators import forecast
from viewpulse.operators import metrics as m
from viewpulse.plans import common
from viewpulse.schemas import FLAT_SOURCE_FIELDS
from viewpulse.session import run_dir
from viewpulse.sinks import analytics as sink
from viewpulse.sinks.batches import job_batch_id, rebuild_table
from viewpulse.sources.messages import excluding_topics, of_topic


def decode_snapshots(spark: SparkSession, data_dir: str, topic: str = PROCESSING_TOPIC) -> DataFrame:
    """Typed snapshots of the processing topic, one per decodable message."""
    return common.decoded(spark, data_dir, topic)


def decode_tolerant(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """All messages with JSON text or a rejection reason; rejects are written apart."""
    msgs = common.messages(spark, data_dir)
    out = rejects_dir or run_dir(spark, "rejects")
    dec.rejected_messages(msgs).write.mode("errorifexists").parquet(out)
    return dec.decode_tolerant(msgs)


def multi_topic_scan(spark: SparkSession, data_dir: str, excluded=DEFAULT_EXCLUDED_TOPICS) -> DataFrame:
    """Every non-excluded topic's messages with their JSON text, or null when undecodable."""
    out = dec.decode_tolerant(excluding_topics(common.messages(spark, data_dir), excluded))
    return out.select("topic", "partition", "offset", F.col("json").alias("value"))


def flatten_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine flat analytics columns per decoded snapshot."""
    return dec.flatten_snapshots(common.decoded(spark, data_dir, fields=FLAT_SOURCE_FIELDS))


def engagement_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat snapshots with their engagement ratio."""
    return common.flat(spark, data_dir)


def tumbling_windows(spark: SparkSession, data_dir: str, window: str = WINDOW) -> DataFrame:
    """Each flat snapshot with its one-hour window bounds."""
    return m.tumbling_windows(common.flat(spark, data_dir), window).select(
        "partition", "offset", "video_id", "event_timestamp", "window_start", "window_end"
    )


def video_hourly(spark: SparkSession, data_dir: str, window: str = WINDOW) -> DataFrame:
    """Hourly growth, totals and mean engagement per video group and window."""
    return m.video_hourly(common.flat(spark, data_dir), window)


def channel_hourly(spark: SparkSession, data_dir: str, window: str = WINDOW) -> DataFrame:
    """Hourly channel averages, grouped also by publish date."""
    return m.channel_hourly(common.flat(spark, data_dir), window, by_publish_date=True)


def channel_hourly_merged(spark: SparkSession, data_dir: str, window: str = WINDOW) -> DataFrame:
    """Hourly channel averages over all of a channel's videos."""
    return m.channel_hourly(common.flat(spark, data_dir), window, by_publish_date=False)


def hourly_rates(spark: SparkSession, data_dir: str, window: str = WINDOW) -> DataFrame:
    """Per-hour growth of each video window."""
    rates = m.hourly_rates(m.video_hourly(common.flat(spark, data_dir), window), m.window_hours_of(window))
    return rates.select(
        "window_start", "window_end", *m.VIDEO_KEYS,
        "views_per_hour", "likes_per_hour", "comments_per_hour",
        "views_growth_rate", "likes_growth_rate", "comments_growth_rate",
    )


def document_keys(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Document ids and text bounds of every video and channel hourly row."""
    flat = common.flat(spark, data_dir)
    return docs.document_keys(m.video_hourly(flat), m.channel_hourly(flat), as_of)


def video_docs(flat: DataFrame, as_of, window: str = WINDOW) -> DataFrame:
    """Video analytics documents (with ``latest_event``) from flat snapshots."""
    rows = m.hourly_rates(m.video_hourly(flat, window, keep_latest=True), m.window_hours_of(window))
    return docs.video_documents(rows, as_of)


def channel_docs(flat: DataFrame, as_of, window: str = WINDOW) -> DataFrame:
    """Channel analytics documents (with ``latest_event``) from flat snapshots."""
    return docs.channel_documents(m.channel_hourly(flat, window, keep_latest=True), as_of)


def video_analytics_sink(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, table_dir: str | None = None
) -> DataFrame:
    """Upsert hourly video documents into the video_analytics table and return the table."""
    path = table_dir or run_dir(spark, "video_analytics")
    sink.write_documents(video_docs(common.flat(spark, data_dir), as_of), path, job_batch_id())
    return sink.read_video_analytics(spark, path)


def channel_analytics_sink(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, table_dir: str | None = None
) -> DataFrame:
    """Upsert hourly channel documents into the channel_analytics table and return the table."""
    path = table_dir or run_dir(spark, "channel_analytics")
    sink.write_documents(channel_docs(common.flat(spark, data_dir), as_of), path, job_batch_id())
    return sink.read_channel_analytics(spark, path)


def backfill_analytics(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Rebuild both analytics tables from the whole processing topic in one batch.

    Supersedes ``<out_dir>/video_analytics`` and ``<out_dir>/channel_analytics`` with a
    rebuild batch (earlier batches stay on disk but are no longer read) and writes
    undecodable messages to a new rejects folder.  Nothing is dropped as late.
    """
    base = out_dir or run_dir(spark, "backfill")
    msgs = of_topic(common.messages(spark, data_dir), PROCESSING_TOPIC)
    dec.rejected_messages(msgs).write.mode("errorifexists").parquet(f"{base}/rejects/{uuid.uuid4().hex}")
    flat = dec.flat_snapshots(msgs).persist()
    try:
        for name, built in (("video_analytics", video_docs(flat, as_of)), ("channel_analytics", channel_docs(flat, as_of))):
            rebuild_table(built, f"{base}/{name}")
    finally:
        flat.unpersist()
    return sink.read_video_analytics(spark, f"{base}/video_analytics")


def channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-level channel figures from the flat snapshots, for ranges beyond the dashboard's 72 hours."""
    return m.channel_daily(common.flat(spark, data_dir))


def forecast_views(spark: SparkSession, data_dir: str, horizon_hours: float = 1.0) -> DataFrame:
    """Every video's view count expected one horizon after its newest snapshot, with a backtest."""
    return forecast.forecast_views(common.flat(spark, data_dir), horizon_hours)


def late_arrivals(spark: SparkSession, data_dir: str, delay_seconds: int = 3600) -> DataFrame:
    """Snapshots whose broker time is more than ``delay_seconds`` after their collection time."""
    d = common.decoded(spark, data_dir, fields=["video_id", "timestamp"])
    lateness = F.unix_micros("broker_timestamp") - F.unix_micros("timestamp")
    return d.where(F.col("timestamp").isNotNull() & (lateness > F.lit(delay_seconds * 1_000_000))).select(
        "partition",
        "offset",
        "video_id",
        F.col("timestamp").alias("event_timestamp"),
        "broker_timestamp",
        F.floor(lateness / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"),
    )


# DuckDB SQL (tables registered as views under their names) stating what the
# analytics queries return.  Flat snapshots: one row per distinct processing-topic message
# that is valid UTF-8 holding a strict JSON object; counters only from JSON integers.
FLAT_SNAPSHOTS_SQL = r"""
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value
  FROM snapshot_messages WHERE topic = 'video_stats_processing'
), t AS (
  SELECT "partition", "offset", "timestamp" AS broker_timestamp, try(decode(value)) AS s FROM m
), j AS (
  SELECT * FROM t WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
), f AS (
  SELECT "partition", "offset", broker_timestamp,
    s->>'$.video_id' AS video_id,
    s->>'$.title' AS title,
    CASE WHEN json_type(s, '$.channel_info') = 'OBJECT' THEN s->>'$.channel_info.id' END AS channel_id,
    CASE WHEN json_type(s, '$.channel_info') = 'OBJECT' THEN s->>'$.channel_info.title' END AS channel_title,
    s->>'$.published_at' AS publish_date,
    CASE WHEN json_type(s, '$.statistics.view_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s->>'$.statistics.view_count' AS BIGINT) END AS view_count,
    CASE WHEN json_type(s, '$.statistics.like_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s->>'$.statistics.like_count' AS BIGINT) END AS like_count,
    CASE WHEN json_type(s, '$.statistics.comment_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s->>'$.statistics.comment_count' AS BIGINT) END AS comment_count,
    CASE WHEN json_type(s, '$.timestamp') = 'VARCHAR'
          AND regexp_full_match(s->>'$.timestamp', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
         THEN TRY_CAST(rtrim(s->>'$.timestamp', 'Z') AS TIMESTAMP) END AS event_timestamp
  FROM j
)
SELECT *, CASE WHEN view_count > 0 THEN (CAST(like_count AS DOUBLE) + CAST(comment_count AS DOUBLE)) / view_count ELSE 0.0 END AS engagement_ratio
FROM f
"""

ENGAGEMENT_RATIO_SQL = f"""
SELECT "partition", "offset", video_id, title, channel_id, channel_title, publish_date,
       view_count, like_count, comment_count, event_timestamp, engagement_ratio
FROM ({FLAT_SNAPSHOTS_SQL}) x
"""

FLATTEN_SNAPSHOTS_SQL = f"""
SELECT "partition", "offset", video_id, title, channel_id, channel_title, publish_date,
       view_count, like_count, comment_count, event_timestamp
FROM ({FLAT_SNAPSHOTS_SQL}) x
"""

TUMBLING_WINDOWS_SQL = f"""
SELECT "partition", "offset", video_id, event_timestamp,
       time_bucket(INTERVAL 1 hour, event_timestamp) AS window_start,
       time_bucket(INTERVAL 1 hour, event_timestamp) + INTERVAL 1 hour AS window_end
FROM ({FLAT_SNAPSHOTS_SQL}) x WHERE event_timestamp IS NOT NULL
"""

VIDEO_HOURLY_SQL = f"""
SELECT time_bucket(INTERVAL 1 hour, event_timestamp) AS window_start,
       time_bucket(INTERVAL 1 hour, event_timestamp) + INTERVAL 1 hour AS window_end,
       video_id, title, channel_id, channel_title, publish_date,
       max(view_count) - min(view_count) AS views_growth,
       max(like_count) - min(like_count) AS likes_growth,
       max(comment_count) - min(comment_count) AS comments_growth,
       max(view_count) AS total_views, max(like_count) AS total_likes, max(comment_count) AS total_comments,
       avg(engagement_ratio) AS engagement_rate,
       count(video_id) AS data_points
FROM ({FLAT_SNAPSHOTS_SQL}) x WHERE event_timestamp IS NOT NULL
GROUP BY ALL
"""

CHANNEL_HOURLY_SQL = f"""
SELECT time_bucket(INTERVAL 1 hour, event_timestamp) AS window_start,
       time_bucket(INTERVAL 1 hour, event_timestamp) + INTERVAL 1 hour AS window_end,
       channel_id, channel_title, publish_date,
       avg(engagement_ratio) AS avg_engagement, avg(like_count) AS avg_likes,
       avg(view_count) AS avg_views, avg(comment_count) AS avg_comments,
       count(video_id) AS video_count
FROM ({FLAT_SNAPSHOTS_SQL}) x WHERE event_timestamp IS NOT NULL
GROUP BY ALL
"""

CHANNEL_HOURLY_MERGED_SQL = f"""
SELECT time_bucket(INTERVAL 1 hour, event_timestamp) AS window_start,
       time_bucket(INTERVAL 1 hour, event_timestamp) + INTERVAL 1 hour AS window_end,
       channel_id, channel_title,
       avg(engagement_ratio) AS avg_engagement, avg(like_count) AS avg_likes,
       avg(view_count) AS avg_views, avg(comment_count) AS avg_comments,
       count(video_id) AS video_count
FROM ({FLAT_SNAPSHOTS_SQL}) x WHERE event_timestamp IS NOT NULL
GROUP BY ALL
"""

HOURLY_RATES_SQL = f"""
SELECT window_start, window_end, video_id, title, channel_id, channel_title, publish_date,
       views_growth / 1.0 AS views_per_hour, likes_growth / 1.0 AS likes_per_hour,
       comments_growth / 1.0 AS comments_per_hour,
       views_growth / 1.0 AS views_growth_rate, likes_growth / 1.0 AS likes_growth_rate,
       comments_growth / 1.0 AS comments_growth_rate
FROM ({VIDEO_HOURLY_SQL}) h
"""

VIDEO_ANALYTICS_SINK_SQL = f"""
WITH g AS (
  SELECT time_bucket(INTERVAL 1 hour, event_timestamp) AS ws,
         video_id, title, channel_id, channel_title, publish_date,
         CAST(max(view_count) - min(view_count) AS DOUBLE) AS views_growth_rate,
         CAST(max(like_count) - min(like_count) AS DOUBLE) AS likes_growth_rate,
         CAST(max(comment_count) - min(comment_count) AS DOUBLE) AS comments_growth_rate,
         max(view_count) AS total_views, max(like_count) AS total_likes, max(comment_count) AS total_comments,
         avg(engagement_ratio) AS engagement_rate,
         max(event_timestamp) AS latest
  FROM ({FLAT_SNAPSHOTS_SQL}) x WHERE event_timestamp IS NOT NULL AND video_id IS NOT NULL
  GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (
      PARTITION BY video_id, ws
      ORDER BY latest DESC, title ASC NULLS FIRST, channel_id ASC NULLS FIRST,
               channel_title ASC NULLS FIRST, publish_date ASC NULLS FIRST) AS rn
  FROM g
)
SELECT video_id || '_' || strftime(ws, '%Y-%m-%dT%H:%M:%SZ') AS doc_id,
       video_id, title, channel_id, channel_title, publish_date,
       views_growth_rate, likes_growth_rate, comments_growth_rate,
       total_views, total_likes, total_comments, engagement_rate,
       views_growth_rate AS views_per_hour, likes_growth_rate AS likes_per_hour,
       comments_growth_rate AS comments_per_hour,
       strftime(ws, '%Y-%m-%dT%H:%M:%SZ') AS window_start,
       strftime(ws + INTERVAL 1 hour, '%Y-%m-%dT%H:%M:%SZ') AS window_end,
       '2026-03-31T00:00:00Z' AS "timestamp"
FROM r WHERE rn = 1
"""

CHANNEL_ANALYTICS_SINK_SQL = f"""
WITH g AS (
  SELECT time_bucket(INTERVAL 1 hour, event_timestamp) AS ws,
         channel_id, channel_title, publish_date,
         avg(engagement_ratio) AS avg_engagement, avg(like_count) AS avg_likes,
         avg(view_count) AS avg_views, avg(comment_count) AS avg_comments,
         count(video_id) AS video_count, max(event_timestamp) AS latest
  FROM ({FLAT_SNAPSHOTS_SQL}) x WHERE event_timestamp IS NOT NULL AND channel_id IS NOT NULL
  GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (
      PARTITION BY channel_id, ws
      ORDER BY latest DESC, channel_title ASC NULLS FIRST, publish_date ASC NULLS FIRST) AS rn
  FROM g
)
SELECT channel_id || '_' || strftime(ws, '%Y-%m-%dT%H:%M:%SZ') AS doc_id,
       channel_id, channel_title, avg_engagement, avg_likes, avg_views, avg_comments, video_count,
       strftime(ws, '%Y-%m-%dT%H:%M:%SZ') AS window_start,
       strftime(ws + INTERVAL 1 hour, '%Y-%m-%dT%H:%M:%SZ') AS window_end,
       '2026-03-31T00:00:00Z' AS "timestamp", publish_date
FROM r WHERE rn = 1
"""

LATE_ARRIVALS_SQL = f"""
SELECT "partition", "offset", video_id, event_timestamp,
       timezone('UTC', broker_timestamp) AS broker_timestamp,
       CAST(floor(epoch_us(timezone('UTC', broker_timestamp)) - epoch_us(event_timestamp)) // 1000000 AS BIGINT) AS lateness_seconds
FROM ({FLAT_SNAPSHOTS_SQL}) x
WHERE event_timestamp IS NOT NULL
  AND epoch_us(timezone('UTC', broker_timestamp)) - epoch_us(event_timestamp) > CAST(3600000000 AS BIGINT)
"""

DECODE_TOLERANT_SQL = r"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", value FROM snapshot_messages),
t AS (SELECT topic, "partition", "offset", try(decode(value)) AS s FROM m)
SELECT topic, "partition", "offset",
       coalesce(s IS NOT NULL AND json_valid(s), false) AS valid,
       CASE WHEN s IS NOT NULL AND json_valid(s) THEN s END AS json,
       CASE WHEN s IS NULL THEN 'utf8' WHEN NOT json_valid(s) THEN 'json' END AS reason
FROM t
"""

MULTI_TOPIC_SCAN_SQL = r"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", value FROM snapshot_messages
           WHERE topic NOT IN ('local-connect-config', 'local-connect-offsets', 'local-connect-status', '__consumer_offsets')),
t AS (SELECT topic, "partition", "offset", try(decode(value)) AS s FROM m)
SELECT topic, "partition", "offset", CASE WHEN s IS NOT NULL AND json_valid(s) THEN s END AS value FROM t
"""

DOCUMENT_KEYS_SQL = f"""
SELECT 'video' AS entity, video_id AS entity_id, window_start,
       strftime(window_start, '%Y-%m-%dT%H:%M:%SZ') AS window_start_text,
       strftime(window_end, '%Y-%m-%dT%H:%M:%SZ') AS window_end_text,
       '2026-03-31T00:00:00Z' AS "timestamp",
       video_id || '_' || strftime(window_start, '%Y-%m-%dT%H:%M:%SZ') AS doc_id
FROM ({VIDEO_HOURLY_SQL}) v
UNION ALL
SELECT 'channel', channel_id, window_start,
       strftime(window_start, '%Y-%m-%dT%H:%M:%SZ'), strftime(window_end, '%Y-%m-%dT%H:%M:%SZ'),
       '2026-03-31T00:00:00Z', channel_id || '_' || strftime(window_start, '%Y-%m-%dT%H:%M:%SZ')
FROM ({CHANNEL_HOURLY_SQL}) c
"""

CHANNEL_DAILY_SQL = f"""
WITH v AS (
  SELECT CAST(event_timestamp AS DATE) AS day, channel_id, channel_title, video_id,
         count(video_id) AS n, sum(engagement_ratio) AS rs, count(engagement_ratio) AS rn,
         max(view_count) - min(view_count) AS vg, max(like_count) - min(like_count) AS lg
  FROM ({FLAT_SNAPSHOTS_SQL}) f WHERE event_timestamp IS NOT NULL
  GROUP BY ALL
)
SELECT day, channel_id, channel_title, count(video_id) AS videos, CAST(sum(n) AS BIGINT) AS snapshots,
       sum(rs) / sum(rn) AS avg_engagement, CAST(sum(vg) AS BIGINT) AS views_growth, CAST(sum(lg) AS BIGINT) AS likes_growth
FROM v GROUP BY ALL
"""
