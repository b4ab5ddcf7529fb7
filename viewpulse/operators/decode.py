"""Decoding broker messages into typed snapshots and flat analytics rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.jsontext import decode_reason, is_json_object_text, message_text
from viewpulse.functions.timestamps import parse_event_time
from viewpulse.schemas import FLAT_SOURCE_FIELDS, SNAPSHOT_FIELDS, SNAPSHOT_NAMES, snapshot_wire_ddl
from viewpulse.sources.messages import MESSAGE_KEY, distinct_messages

# Strict parsing: no single quotes, no NaN; a wrong-typed field yields null for that field only.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def decode_tolerant(messages: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """Every message with its JSON text or a rejection reason; never fails on bad input.

    Columns: topic, partition, offset, valid, json, reason ('utf8' or 'json').
    """
    if dedupe:
        messages = distinct_messages(messages)
    reason = decode_reason(F.col("value"))
    return (
        messages.select("topic", "partition", "offset", message_text("value").alias("_text"), reason.alias("reason"))
        .select(
            "topic",
            "partition",
            "offset",
            F.col("reason").isNull().alias("valid"),
            F.when(F.col("reason").isNull(), F.col("_text")).alias("json"),
            "reason",
        )
    )


def rejected_messages(messages: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """Messages that are not valid UTF-8 or not strict JSON, with raw bytes and reason.

    Copies of a message are identical, so rejects are picked before copies are removed:
    only the (rare) rejected messages reach the shuffle.
    """
    bad = messages.select(
        "topic", "partition", "offset", "timestamp", "value", decode_reason(F.col("value")).alias("reason")
    ).where(F.col("reason").isNotNull())
    return distinct_messages(bad) if dedupe else bad


def decodable_objects(messages: DataFrame) -> DataFrame:
    """Messages whose value is valid UTF-8 holding exactly one strict JSON object."""
    text = message_text("value")
    return messages.where(decode_reason(F.col("value")).isNull() & is_json_object_text(text))


def _text(value: Column) -> Column:
    """The text of a JSON string; null for a value of any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _field(name: str, kind: str) -> Column:
    """A snapshot field from its parsed value of the same name."""
    value = F.col(f"`{name}`")
    if name == "timestamp":
        return parse_event_time(value)
    if name == "channel_info":
        return F.when(value.isNotNull(), value.withField("id", _text(value["id"])).withField("title", _text(value["title"])))
    return _text(value) if kind == "string" else value


def typed_snapshots(messages: DataFrame, fields: Sequence[str] = SNAPSHOT_NAMES, keep: Sequence[str | Column] = ()) -> DataFrame:
    """The message position, ``broker_timestamp``, ``keep`` and typed snapshot ``fields`` of every message.

    Each text is parsed once, for these fields alone: the parsed value leaves through a
    generator, so that conditions on a field aren't moved below it, where they would parse again.
    """
    parsed = F.from_json(message_text("value"), snapshot_wire_ddl(fields), JSON_OPTIONS)
    rows = messages.select(*MESSAGE_KEY, F.col("timestamp").alias("broker_timestamp"), *keep, F.inline(F.array(parsed)))
    kept = rows.columns[: len(rows.columns) - len(fields)]
    return rows.select(*kept, *[_field(name, kind).alias(name) for name, kind in SNAPSHOT_FIELDS if name in fields])


def decode_snapshots(messages: DataFrame, *, fields: Sequence[str] = SNAPSHOT_NAMES, dedupe: bool = True) -> DataFrame:
    """Messages holding one JSON object, parsed with the fixed 21-field snapshot schema.

    Absent, null or wrong-typed fields are null; counters are 64-bit; ``timestamp`` is the
    collection time parsed from naive or Z-suffixed ISO text.  Parsing happens before copy
    removal, so only the typed columns cross the shuffle; ``fields`` names those a caller needs.
    """
    decoded = typed_snapshots(decodable_objects(messages), fields)
    if dedupe:
        decoded = _distinct_decoded(decoded)
    return decoded.drop("topic")


def checked_snapshots(messages: DataFrame) -> DataFrame:
    """Every message parsed once for the flat columns, with the ``reason`` if it can't be decoded.

    ``is_object`` tells whether it holds a JSON object; ``value`` is kept only where there is a reason.
    """
    return typed_snapshots(
        messages.withColumn("reason", decode_reason(F.col("value"))), FLAT_SOURCE_FIELDS,
        keep=["reason", is_json_object_text(message_text("value")).alias("is_object"), F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")],
    )


def flat_columns() -> list:
    """The nine flat columns of a decoded snapshot."""
    return [
        "video_id",
        "title",
        F.col("channel_info.id").alias("channel_id"),
        F.col("channel_info.title").alias("channel_title"),
        F.col("published_at").alias("publish_date"),
        F.col("statistics.view_count").alias("view_count"),
        F.col("statistics.like_count").alias("like_count"),
        F.col("statistics.comment_count").alias("comment_count"),
        F.col("timestamp").alias("event_timestamp"),
    ]


def flatten_snapshots(decoded: DataFrame) -> DataFrame:
    """The nine flat columns used by the hourly metrics, keeping partition and offset."""
    return decoded.select("partition", "offset", *flat_columns())


def flat_snapshots(messages: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """Flat analytics rows with engagement ratio, one per message.

    In batch, copies are removed after the narrow projection with ``distinct``:
    copies are identical rows, so this equals de-duplicating by message position
    while hashing only the nine flat columns.  A stream de-duplicates by position.
    """
    decoded = typed_snapshots(decodable_objects(messages), FLAT_SOURCE_FIELDS)
    if dedupe and decoded.isStreaming:
        decoded = _distinct_decoded(decoded)
    flat = decoded.select("topic", "partition", "offset", *flat_columns())
    if dedupe and not decoded.isStreaming:
        flat = flat.distinct()
    return engagement_ratio(flat.drop("topic"))


def _distinct_decoded(decoded: DataFrame) -> DataFrame:
    """One row per message position, in a stream across all its batches."""
    return decoded.dropDuplicates(MESSAGE_KEY)


def engagement_ratio(flat: DataFrame) -> DataFrame:
    """Add (likes + comments) / views; 0.0 unless views > 0; null when an addend is null."""
    views = F.col("view_count")
    ratio = (F.col("like_count").cast("double") + F.col("comment_count").cast("double")) / views.cast("double")
    return flat.withColumn("engagement_ratio", F.when(views > 0, ratio).otherwise(F.lit(0.0)))
