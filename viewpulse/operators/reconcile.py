"""Messages that reached only one of two topics which should carry the same ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.config import PROCESSING_TOPIC, RAW_TOPIC
from viewpulse.functions.jsontext import decode_reason, is_json_object_text, message_text
from viewpulse.operators.decode import typed_snapshots
from viewpulse.sources.messages import MESSAGE_KEY


def _digest(value: str = "value") -> Column:
    return F.unhex(F.sha2(F.col(value), 256)).alias("digest")


def topic_gaps(messages: DataFrame, sent: DataFrame, topics: tuple[str, str] = (RAW_TOPIC, PROCESSING_TOPIC)) -> DataFrame:
    """Each value that one of ``topics`` lacks, with its first message in the other.

    ``sent`` (topic, value) holds what earlier runs sent since ``messages`` were landed.  Values
    are told apart by content hash, so the comparison moves positions and hashes only; the
    values themselves are fetched for the gaps.  Being sent more often to one topic is no gap.
    """
    held = messages.where(F.col("topic").isin(*topics))
    places = held.select(*MESSAGE_KEY, _digest()).distinct().unionByName(sent.select("topic", _digest()), allowMissingColumns=True)
    one, other = (F.col("topic") == topic for topic in topics)
    place = F.struct("partition", "offset")
    found = places.groupBy("digest").agg(
        F.count_if(one).alias("in_one"), F.count_if(other).alias("in_other"), F.min(F.struct("topic", place.alias("at"))).alias("first")
    )
    gaps = found.where("in_one = 0 or in_other = 0").select(
        F.when(F.col("in_one") == 0, topics[0]).otherwise(topics[1]).alias("missing_topic"),
        F.col("first.topic").alias("topic"), "first.at.*", (F.col("in_one") + F.col("in_other")).alias("copies"),
    )
    values = held.join(gaps, MESSAGE_KEY).dropDuplicates(MESSAGE_KEY)
    decodable = decode_reason(F.col("value")).isNull() & is_json_object_text(message_text("value"))
    typed = typed_snapshots(values, ["video_id", "timestamp"], keep=["missing_topic", "copies", "value", decodable.alias("decodable")])
    return typed.select(
        "missing_topic", "partition", "offset", "copies",
        F.when(F.col("decodable"), F.col("video_id")).alias("video_id"),
        F.when(F.col("decodable"), F.col("timestamp")).alias("event_timestamp"),
        "value",
    )
