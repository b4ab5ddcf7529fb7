"""The whole chain in one run, from landed payloads to the saved dashboard."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.config import DEFAULT_AS_OF
from viewpulse.operators.collect import publish_snapshots
from viewpulse.plans import analytics, collection, dashboard, store
from viewpulse.session import run_dir, table_path


def collect_to_dashboard(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Build and publish a snapshot of every landed payload, and bring all that follows up to date from the messages.

    ``out_dir``, a new folder, then holds the rejected payloads, the published messages, the
    store (videos, channels, video_history), both hourly analytics tables and the dashboard's
    charts.  Everything after the publishing works on the messages alone.  Returns the
    video_analytics table.
    """
    base = out_dir or run_dir(spark, "collect_to_dashboard")
    published = publish_snapshots(collection.build_snapshots(spark, data_dir, f"{base}/payload_rejects"))
    # The landed table plays the broker's part: each message gets its place when it is written.
    published.select(
        "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "timestamp", F.col("value").cast("binary").alias("value")
    ).write.parquet(table_path(base, "snapshot_messages"))

    store.ingest_fanout(spark, base, f"{base}/store")
    videos = analytics.backfill_analytics(spark, base, as_of, f"{base}/analytics")
    dashboard.index_dashboard(spark, base, as_of, out_dir=f"{base}/dashboard")
    return videos
