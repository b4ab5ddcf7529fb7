"""Broker messages: topic selection, copy removal and streaming reads.

Messages carry the Kafka envelope ``topic, partition, offset, timestamp, value``.
``(topic, partition, offset)`` identifies a message.  Landed message tables can
hold the same message twice; :func:`distinct_messages` keeps one copy.  A Kafka
source never repeats a position, so there the step only costs a shuffle and
can be switched off.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.config import DEFAULT_EXCLUDED_TOPICS, PROCESSING_TOPIC
from viewpulse.schemas import MESSAGE_DDL

MESSAGE_KEY = ["topic", "partition", "offset"]


def envelope(df: DataFrame) -> DataFrame:
    """The five envelope columns with their canonical types."""
    return df.select(
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.col("value").cast("binary").alias("value"),
    )


def of_topic(messages: DataFrame, topic: str = PROCESSING_TOPIC) -> DataFrame:
    """Messages of one topic, matched exactly (pushed down to the scan)."""
    return messages.where(F.col("topic") == F.lit(topic))


def excluding_topics(messages: DataFrame, excluded: Iterable[str] = DEFAULT_EXCLUDED_TOPICS) -> DataFrame:
    """Messages of every topic except the deny-list, matched exactly."""
    excluded = list(excluded)
    if not excluded:
        return messages
    return messages.where(~F.col("topic").isin(excluded))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message position.  Copies of a message are identical rows.

    A stream remembers every position it has seen.  A watermark on broker time would bound
    that, but it would also drop the first copy of messages from a partition that lags.
    """
    return messages.dropDuplicates(MESSAGE_KEY)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Landed broker messages as a batch DataFrame."""
    return envelope(spark.read.schema(MESSAGE_DDL).parquet(path))


def stream_messages(
    spark: SparkSession,
    path: str | None = None,
    *,
    source_format: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Broker messages as a stream, from the earliest available position.

    ``source_format="parquet"`` (or ``"json"``) replays landed message files,
    one or more files per trigger.  ``source_format="kafka"`` reads the broker
    directly; pass ``kafka.bootstrap.servers`` and ``subscribe`` or
    ``subscribePattern`` in ``options``.  The Kafka path needs the Kafka
    connector on the classpath.
    """
    reader = spark.readStream.format(source_format)
    opts = dict(options or {})
    if source_format == "kafka":
        opts.setdefault("startingOffsets", "earliest")
    else:
        reader = reader.schema(MESSAGE_DDL)
        if max_files_per_trigger is not None:
            opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    if path is not None and source_format != "kafka":
        path, name_filter = _stream_folder(spark, path)
        if name_filter:
            opts["pathGlobFilter"] = name_filter
    reader = reader.options(**opts)
    df = reader.load(path) if path is not None else reader.load()
    return envelope(df)


def _stream_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads folders: a single-file table becomes its folder plus a name filter."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def snapshot_source(messages: DataFrame, topic: str = PROCESSING_TOPIC, *, dedupe: bool = True) -> DataFrame:
    """One topic's messages, one row per message, envelope unchanged."""
    picked = of_topic(messages, topic)
    return distinct_messages(picked) if dedupe else picked
