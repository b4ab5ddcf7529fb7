"""Hourly groups as partial aggregates, which merge whenever further snapshots arrive.

A mean can't be merged but its sum and count can, and growth follows from the greatest and
least counter.  Groups kept in this form take late or split input at any time, and give the
same metrics as :func:`viewpulse.operators.metrics.video_hourly` and ``channel_hourly`` do
over all snapshots at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.config import WINDOW
from viewpulse.operators.metrics import CHANNEL_KEYS, LATEST_EVENT, VIDEO_KEYS, tumbling_windows

_COUNTERS = {"views": "view_count", "likes": "like_count", "comments": "comment_count"}
_BOUNDS = ["window_start", "window_end"]

#: Each partial aggregate with the function that makes it and the snapshot column it is made of.
VIDEO_PARTS = {
    **{f"{name}_max": (F.max, counter) for name, counter in _COUNTERS.items()},
    **{f"{name}_min": (F.min, counter) for name, counter in _COUNTERS.items()},
    "ratio_sum": (F.sum, "engagement_ratio"),
    "ratio_count": (F.count, "engagement_ratio"),
    "data_points": (F.count, "video_id"),
    LATEST_EVENT: (F.max, "event_timestamp"),
}
CHANNEL_PARTS = {
    **{f"{name}_sum": (F.sum, counter) for name, counter in _COUNTERS.items()},
    **{f"{name}_count": (F.count, counter) for name, counter in _COUNTERS.items()},
    "ratio_sum": (F.sum, "engagement_ratio"),
    "ratio_count": (F.count, "engagement_ratio"),
    "data_points": (F.count, "video_id"),
    LATEST_EVENT: (F.max, "event_timestamp"),
}


def _ddl(keys: list[str], parts: dict) -> str:
    def kind(name: str) -> str:
        if name == LATEST_EVENT:
            return "timestamp"
        return "double" if name.endswith("_sum") else "bigint"

    columns = [f"{b} timestamp" for b in _BOUNDS] + [f"{k} string" for k in keys] + [f"{p} {kind(p)}" for p in parts]
    return ", ".join([*columns, "date date"])


VIDEO_PARTS_DDL = _ddl(VIDEO_KEYS, VIDEO_PARTS)
CHANNEL_PARTS_DDL = _ddl(CHANNEL_KEYS, CHANNEL_PARTS)


def _start(flat: DataFrame, keys: list[str], parts: dict, window: str, also: list[str]) -> DataFrame:
    def made(name: str) -> Column:
        how, column = parts[name]
        return how(F.col(column).cast("double") if how is F.sum else F.col(column)).alias(name)

    groups = tumbling_windows(flat, window).groupBy(*_BOUNDS, *keys, *also).agg(*[made(name) for name in parts])
    return groups.withColumn("date", F.to_date("window_start"))


def video_partials(flat: DataFrame, window: str = WINDOW, also: list[str] | None = None) -> DataFrame:
    """Partial aggregates of each window and video group, separately for each value of the columns ``also``."""
    return _start(flat, VIDEO_KEYS, VIDEO_PARTS, window, also or [])


def channel_partials(flat: DataFrame, window: str = WINDOW, also: list[str] | None = None) -> DataFrame:
    """Partial aggregates of each window, channel and publish date."""
    return _start(flat, CHANNEL_KEYS, CHANNEL_PARTS, window, also or [])


def _merge(rows: DataFrame, keys: list[str], parts: dict) -> DataFrame:
    merged = {name: (F.sum if how is F.count else how)(name).alias(name) for name, (how, _) in parts.items()}
    return rows.groupBy(*_BOUNDS, *keys).agg(*merged.values())


def _mean(name: str) -> Column:
    return F.when(F.col(f"{name}_count") > 0, F.col(f"{name}_sum") / F.col(f"{name}_count"))


def merge_videos(rows: DataFrame) -> DataFrame:
    """Hourly video metrics, with ``latest_event``, from any number of partial aggregates of each group."""
    merged = _merge(rows, VIDEO_KEYS, VIDEO_PARTS)
    return merged.select(
        *_BOUNDS, *VIDEO_KEYS,
        *[F.try_subtract(F.col(f"{name}_max"), F.col(f"{name}_min")).alias(f"{name}_growth") for name in _COUNTERS],
        *[F.col(f"{name}_max").alias(f"total_{name}") for name in _COUNTERS],
        _mean("ratio").alias("engagement_rate"), "data_points", LATEST_EVENT,
    )


def merge_channels(rows: DataFrame) -> DataFrame:
    """Hourly channel metrics, with ``latest_event``, from any number of partial aggregates of each group."""
    return _merge(rows, CHANNEL_KEYS, CHANNEL_PARTS).select(
        *_BOUNDS, *CHANNEL_KEYS, _mean("ratio").alias("avg_engagement"),
        *[_mean(name).alias(f"avg_{name}") for name in _COUNTERS],
        F.col("data_points").alias("video_count"), LATEST_EVENT,
    )
