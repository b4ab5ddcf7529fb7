"""Streaming hourly analytics: the processing topic into the two analytics tables.

Each job is its own query with its own checkpoint (aggregation state, watermark and
source progress).  Snapshots pass a one-hour event-time watermark; the hourly groups
are aggregated statefully in update mode, and every trigger's changed groups are
shaped into documents and upserted by id.  Undecodable messages go to a rejects
table through a separate append-only query.

Messages are decoded once, by the query that removes their copies; what it lands feeds
all the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewpulse.config import PROCESSING_TOPIC, WATERMARK_DELAY, WINDOW
from viewpulse.operators import documents as docs
from viewpulse.operators import metrics as m
from viewpulse.operators.decode import checked_snapshots, engagement_ratio, flat_columns, flat_snapshots, rejected_messages
from viewpulse.sinks import analytics as sink
from viewpulse.sinks.batches import write_batch
from viewpulse.sources.messages import distinct_messages, of_topic

#: A landed message: ``value`` and ``reason`` where it can't be decoded, else its flat snapshot.
DECODED_DDL = (
    "topic string, partition int, offset bigint, timestamp timestamp, value binary, reason string, is_object boolean, "
    "video_id string, title string, channel_id string, channel_title string, publish_date string, "
    "view_count bigint, like_count bigint, comment_count bigint, event_timestamp timestamp, engagement_ratio double"
)


@dataclass(frozen=True)
class AnalyticsLayout:
    """Folders of the analytics tables, rejects and checkpoints under one base folder."""

    base: str

    @property
    def video_analytics(self) -> str:
        return f"{self.base}/video_analytics"

    @property
    def channel_analytics(self) -> str:
        return f"{self.base}/channel_analytics"

    @property
    def rejects(self) -> str:
        return f"{self.base}/rejects"

    @property
    def messages(self) -> str:
        return f"{self.base}/decoded_messages"

    def checkpoint(self, job: str) -> str:
        return f"{self.base}/_checkpoints/decoded/{job}"


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def watermarked_flat(messages: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Flat snapshots of the processing topic behind an event-time watermark.

    The stream must already hold one row per message (a Kafka topic, or
    :func:`stream_decoded`): a query may define only one watermark, and it belongs to
    event time here.
    """
    rows = of_topic(messages, PROCESSING_TOPIC)
    flat = rows.where("reason is null and is_object") if _is_decoded(rows) else flat_snapshots(rows, dedupe=False)
    return flat.withWatermark("event_timestamp", delay)


def _is_decoded(messages: DataFrame) -> bool:
    return "reason" in messages.columns


def stream_decoded(spark: SparkSession, path: str) -> DataFrame:
    """The messages that :func:`start_decoded_messages` landed in ``path``, as a stream.

    One of its batches spans its files; a trigger takes all of them together.
    """
    return spark.readStream.schema(DECODED_DDL).parquet(path)


def start_decoded_messages(
    messages: DataFrame, out_path: str, checkpoint: str, *, topic: str = PROCESSING_TOPIC, trigger: dict | None = None
) -> StreamingQuery:
    """Land one decoded copy of each message of ``topic`` in ``out_path`` (exactly-once file sink).

    Decoding follows the shuffle that removes copies, so that it runs on all cores however
    the messages are dealt over files.  Downstream jobs read ``out_path`` with :func:`stream_decoded`.
    """
    decoded = checked_snapshots(distinct_messages(of_topic(messages, topic)))
    flat = decoded.select(
        "topic", "partition", "offset", F.col("broker_timestamp").alias("timestamp"), "value", "reason", "is_object", *flat_columns()
    )
    return (
        engagement_ratio(flat).writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _writer(df: DataFrame, checkpoint: str, trigger: dict, name: str | None):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(**trigger)


def start_video_hourly(
    messages: DataFrame, layout: AnalyticsLayout, *, window: str = WINDOW, delay: str = WATERMARK_DELAY,
    trigger: dict | None = None, name: str | None = None,
) -> StreamingQuery:
    """Start the video job: hourly video groups upserted into video_analytics."""
    hours = m.window_hours_of(window)
    groups = m.hourly_rates(m.video_hourly(watermarked_flat(messages, delay), window, keep_latest=True), hours)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sink.write_documents(docs.video_documents(batch, _now()), layout.video_analytics, batch_id)

    w = _writer(groups, layout.checkpoint("video_hourly"), trigger or {"availableNow": True}, name)
    return w.outputMode("update").foreachBatch(upsert).start()


def start_channel_hourly(
    messages: DataFrame, layout: AnalyticsLayout, *, window: str = WINDOW, delay: str = WATERMARK_DELAY,
    trigger: dict | None = None, name: str | None = None,
) -> StreamingQuery:
    """Start the channel job: hourly channel groups upserted into channel_analytics."""
    groups = m.channel_hourly(watermarked_flat(messages, delay), window, keep_latest=True)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sink.write_documents(docs.channel_documents(batch, _now()), layout.channel_analytics, batch_id)

    w = _writer(groups, layout.checkpoint("channel_hourly"), trigger or {"availableNow": True}, name)
    return w.outputMode("update").foreachBatch(upsert).start()


def start_rejects(
    messages: DataFrame, layout: AnalyticsLayout, *, job: str = "rejects", trigger: dict | None = None
) -> StreamingQuery:
    """Start the quarantine: undecodable processing-topic messages into the rejects table."""
    rows = of_topic(messages, PROCESSING_TOPIC)
    if _is_decoded(rows):
        bad = rows.where("reason is not null").select("topic", "partition", "offset", "timestamp", "value", "reason")
    else:
        bad = rejected_messages(rows, dedupe=True)

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, layout.rejects, batch_id)

    w = _writer(bad, layout.checkpoint(job), trigger or {"availableNow": True}, None)
    return w.outputMode("append").foreachBatch(store).start()


def start_window_counts(
    messages: DataFrame, out_dir: str, *, window: str = WINDOW, delay: str = WATERMARK_DELAY, trigger: dict | None = None
) -> StreamingQuery:
    """Snapshots accepted per window behind the watermark (late rows of closed windows are dropped)."""
    counts = (
        watermarked_flat(messages, delay)
        .groupBy(F.window("event_timestamp", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"), F.max("event_timestamp").alias("latest_event"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows", "latest_event")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/window_counts", batch_id)

    w = _writer(counts, f"{out_dir}/_checkpoints/decoded/window_counts", trigger or {"availableNow": True}, None)
    return w.outputMode("update").foreachBatch(store).start()


def progress_rows(spark: SparkSession, queries: dict[str, StreamingQuery]) -> DataFrame:
    """Per query and batch: input rows and rows dropped by the watermark (from query progress)."""
    rows = []
    for job, q in queries.items():
        for p in q.recentProgress:
            dropped = sum(int(op.get("numRowsDroppedByWatermark", 0) or 0) for op in (p.get("stateOperators") or []))
            rows.append((job, int(p["batchId"]), int(p.get("numInputRows", 0)), dropped, p.get("eventTime", {}).get("watermark")))
    return spark.createDataFrame(rows, "job string, batch_id bigint, input_rows bigint, dropped_by_watermark bigint, watermark string")
