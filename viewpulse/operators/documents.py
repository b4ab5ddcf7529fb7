"""Analytics documents: text window bounds, document ids and the winner among groups sharing an id.

A document id is ``<entity id>_<window start>``.  It omits some grouping keys (a renamed
video's title, a channel row's publish date), so several groups can map to one id.  The
group holding the newest snapshot wins; ties go to the remaining keys ascending, nulls
first.  The choice is a ``min_by`` aggregate, which Spark combines partially before the
shuffle, so no id's rows are ever gathered in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.timestamps import iso_seconds
from viewpulse.operators.metrics import LATEST_EVENT
from viewpulse.schemas import CHANNEL_DOC_FIELDS, VIDEO_DOC_FIELDS

VIDEO_TIEBREAK = ["title", "channel_id", "channel_title", "publish_date"]
CHANNEL_TIEBREAK = ["channel_title", "publish_date"]


def as_of_text(as_of: datetime | Column) -> Column:
    """The write time as ``yyyy-MM-ddTHH:mm:ssZ`` text."""
    ts = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return iso_seconds(ts)


def document_id(entity_id: Column, window_start: Column) -> Column:
    """``<entity id>_<window start text>``; null when the entity id is null."""
    return F.concat(entity_id, F.lit("_"), iso_seconds(window_start))


def document_keys(video_rows: DataFrame, channel_rows: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Document keys of video and channel rows, one row per input row."""

    def keyed(rows: DataFrame, entity: str, id_col: str) -> DataFrame:
        return rows.select(
            F.lit(entity).alias("entity"),
            F.col(id_col).alias("entity_id"),
            "window_start",
            iso_seconds(F.col("window_start")).alias("window_start_text"),
            iso_seconds(F.col("window_end")).alias("window_end_text"),
            as_of_text(as_of).alias("timestamp"),
            document_id(F.col(id_col), F.col("window_start")).alias("doc_id"),
        )

    return keyed(video_rows, "video", "video_id").unionByName(keyed(channel_rows, "channel", "channel_id"))


def _shape(rows: DataFrame, fields: list[tuple[str, str]], id_col: str, as_of: datetime | Column) -> DataFrame:
    cols = []
    for name, typ in fields:
        if name in ("window_start", "window_end"):
            cols.append(iso_seconds(F.col(name)).alias(name))
        elif name == "timestamp":
            cols.append((F.col("write_time") if "write_time" in rows.columns else as_of_text(as_of)).alias(name))
        else:
            cols.append(F.col(name).cast(typ).alias(name))
    return rows.where(F.col(id_col).isNotNull()).select(
        document_id(F.col(id_col), F.col("window_start")).alias("doc_id"), *cols, F.col(LATEST_EVENT)
    )


def pick_winners(docs: DataFrame, tiebreak: list[str]) -> DataFrame:
    """One row per doc_id: newest ``latest_event`` first, then ``tiebreak`` ascending, nulls first."""
    payload = [c for c in docs.columns if c not in ("doc_id",)]
    order = F.struct(
        (-F.unix_micros(F.col(LATEST_EVENT))).alias("_newest"), *[F.col(c) for c in tiebreak]
    )
    won = docs.groupBy("doc_id").agg(F.min_by(F.struct(*payload), order).alias("_w"))
    return won.select("doc_id", "_w.*")


def video_documents(video_rates: DataFrame, as_of: datetime | Column) -> DataFrame:
    """18-field video analytics documents, one per doc_id, with ``latest_event`` kept for merging."""
    return pick_winners(_shape(video_rates, VIDEO_DOC_FIELDS, "video_id", as_of), VIDEO_TIEBREAK)


def channel_documents(channel_rows: DataFrame, as_of: datetime | Column) -> DataFrame:
    """11-field channel analytics documents, one per doc_id, with ``latest_event`` kept for merging."""
    return pick_winners(_shape(channel_rows, CHANNEL_DOC_FIELDS, "channel_id", as_of), CHANNEL_TIEBREAK)


VIDEO_DOC_COLUMNS = ["doc_id", *[n for n, _ in VIDEO_DOC_FIELDS]]
CHANNEL_DOC_COLUMNS = ["doc_id", *[n for n, _ in CHANNEL_DOC_FIELDS]]
