"""Store ingest: the raw topic into videos, channels, video_history and rejects.

One streaming query reads the raw topic from the earliest position.  Each
micro-batch is persisted once and written to the four tables; every write
replaces only that batch's partition, so a batch replayed after a failure or a
restart (Spark re-runs the last uncommitted batch from the checkpoint with the
same input) leaves the tables as one uninterrupted run would.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewpulse.config import RAW_TOPIC
from viewpulse.operators.decode import decode_snapshots, rejected_messages
from viewpulse.sinks import store
from viewpulse.sources.messages import of_topic


@dataclass(frozen=True)
class StoreLayout:
    """Folders of the store tables and the ingest checkpoint under one base folder."""

    base: str

    @property
    def videos(self) -> str:
        return f"{self.base}/videos"

    @property
    def channels(self) -> str:
        return f"{self.base}/channels"

    @property
    def history(self) -> str:
        return f"{self.base}/video_history"

    @property
    def rejects(self) -> str:
        return f"{self.base}/rejects"

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/_checkpoints/ingest"


def ingest_batch(batch: DataFrame, batch_id: int, layout: StoreLayout) -> None:
    """Write one batch of raw-topic messages to the four store tables."""
    batch = batch.persist()
    try:
        decoded = decode_snapshots(batch, dedupe=False).persist()
        try:
            store.write_videos(decoded, layout.videos, batch_id)
            store.append_history(decoded, layout.history, batch_id)
            store.write_channels(decoded, layout.channels, batch_id)
        finally:
            decoded.unpersist()
        store.write_rejects(rejected_messages(batch, dedupe=False), layout.rejects, batch_id)
    finally:
        batch.unpersist()


def start_ingest(
    messages: DataFrame,
    layout: StoreLayout,
    *,
    topic: str = RAW_TOPIC,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the ingest over a streaming message DataFrame."""
    # Copies of a message need no removal here: current rows are resolved by arrival, and
    # history and rejects keep the message position, by which readers drop copies.
    stream = of_topic(messages, topic)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, layout))
        .option("checkpointLocation", layout.checkpoint)
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_ingest(spark: SparkSession, messages: DataFrame, layout: StoreLayout, **kw) -> StoreLayout:
    """Run the ingest until the available input is consumed."""
    q = start_ingest(messages, layout, **kw)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return layout
