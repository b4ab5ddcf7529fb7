"""Publishing messages: to a folder of landed message files, or to Kafka topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Append (topic, video_id, timestamp, value) messages to a folder, partitioned by topic."""
    messages.write.mode("append").partitionBy("topic").parquet(path)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, options: dict[str, str] | None = None) -> None:
    """Send each message to its ``topic`` without a key (needs the Kafka connector on the classpath)."""
    (
        messages.select(F.col("topic"), F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .options(**(options or {}))
        .save()
    )
