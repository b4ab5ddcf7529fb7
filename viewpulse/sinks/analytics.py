"""The video_analytics and channel_analytics tables, upserted by document id.

Each write stores the documents of one batch with their ``latest_event``; a reader
keeps each group's newest version (by latest event, then by write) and then the winning group per id, so batch
boundaries never change which group wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.operators.documents import (
    CHANNEL_DOC_COLUMNS,
    CHANNEL_TIEBREAK,
    VIDEO_DOC_COLUMNS,
    VIDEO_TIEBREAK,
    pick_winners,
)
from viewpulse.operators.metrics import LATEST_EVENT
from viewpulse.schemas import CHANNEL_DOC_FIELDS, VIDEO_DOC_FIELDS
from viewpulse.sinks.batches import BATCH_COL, latest_per_key, read_batches, write_batch


def _ddl(fields) -> str:
    return ", ".join(["doc_id string", *[f"`{n}` {t}" for n, t in fields], f"{LATEST_EVENT} timestamp"])


VIDEO_TABLE_DDL = _ddl(VIDEO_DOC_FIELDS)
CHANNEL_TABLE_DDL = _ddl(CHANNEL_DOC_FIELDS)


def write_documents(docs: DataFrame, path: str, batch_id: int) -> None:
    """Upsert one batch of documents (from ``video_documents`` or ``channel_documents``)."""
    write_batch(docs, path, batch_id)


def _resolve(rows: DataFrame, tiebreak: list[str], columns: list[str]) -> DataFrame:
    # One shuffle by doc_id serves both steps; an id only ever has a few rows (one per
    # group and batch), so no id is large.
    newest = latest_per_key(rows.repartition("doc_id"), ["doc_id", *tiebreak], [LATEST_EVENT, BATCH_COL]).drop(BATCH_COL)
    return pick_winners(newest, tiebreak).select(*columns)


def read_video_analytics(spark: SparkSession, path: str) -> DataFrame:
    """Current video_analytics documents, one per doc_id."""
    return _resolve(read_batches(spark, path, VIDEO_TABLE_DDL), VIDEO_TIEBREAK, VIDEO_DOC_COLUMNS)


def read_channel_analytics(spark: SparkSession, path: str) -> DataFrame:
    """Current channel_analytics documents, one per doc_id."""
    return _resolve(read_batches(spark, path, CHANNEL_TABLE_DDL), CHANNEL_TIEBREAK, CHANNEL_DOC_COLUMNS)


def compact_analytics(spark: SparkSession, path: str, new_path: str, *, video: bool = True) -> str:
    """Rewrite an analytics table's current documents as the single batch of ``new_path``.

    The winning version of every group is kept with its ``latest_event``, so later
    upserts into the new folder resolve exactly as they would have in the old one.
    The old folder is left in place for the caller to retire.
    """
    ddl, tiebreak = (VIDEO_TABLE_DDL, VIDEO_TIEBREAK) if video else (CHANNEL_TABLE_DDL, CHANNEL_TIEBREAK)
    rows = read_batches(spark, path, ddl)
    newest = latest_per_key(rows, ["doc_id", *tiebreak], [LATEST_EVENT, BATCH_COL]).drop(BATCH_COL)
    write_batch(pick_winners(newest, tiebreak), new_path, 0)
    return new_path
