"""Inputs shared by several jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewpulse.config import PROCESSING_TOPIC
from viewpulse.operators.decode import decode_snapshots, flat_snapshots
from viewpulse.schemas import SNAPSHOT_NAMES
from viewpulse.session import table_path, use_utc
from viewpulse.sources.messages import of_topic, read_messages


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed broker messages."""
    use_utc(spark)
    return read_messages(spark, table_path(data_dir, "snapshot_messages"))


def decoded(spark: SparkSession, data_dir: str, topic: str = PROCESSING_TOPIC, fields: Sequence[str] = SNAPSHOT_NAMES) -> DataFrame:
    """The ``fields`` of decoded snapshots of one topic, one per message."""
    return decode_snapshots(of_topic(messages(spark, data_dir), topic), fields=fields)


def flat(spark: SparkSession, data_dir: str, topic: str = PROCESSING_TOPIC) -> DataFrame:
    """Flat analytics snapshots of one topic with their engagement ratio."""
    return flat_snapshots(of_topic(messages(spark, data_dir), topic))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table by name."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def table_with_schema(spark: SparkSession, data_dir: str, name: str, ddl: str) -> DataFrame:
    """A stored table read with an explicit schema: absent optional columns become typed nulls."""
    use_utc(spark)
    return spark.read.schema(ddl).parquet(table_path(data_dir, name))
