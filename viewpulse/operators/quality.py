"""Write-time validation of the stored stats collections.

Each rule yields an error name when it fails; ``errors`` lists them in column order
and ``valid`` is true when there are none.  Every input row appears once in the
result, so valid plus rejected always equals the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIDEO_STATS_RULES = [
    ("video_id", "required"),
    ("title", "required"),
    ("channel_id", "required"),
    ("channel_title", "required"),
    ("publish_date", "required"),
    ("view_count", "non_negative"),
    ("like_count", "non_negative"),
    ("timestamp", "required"),
]
CHANNEL_STATS_RULES = [
    ("channel_id", "required"),
    ("channel_title", "required"),
    ("avg_engagement", "non_negative"),
    ("avg_likes", "non_negative"),
    ("avg_views", "non_negative"),
    ("video_count", "non_negative"),
    ("window_start", "required"),
    ("window_end", "required"),
    ("timestamp", "required"),
]


def _errors(rules) -> Column:
    checks = []
    for column, rule in rules:
        c = F.col(column)
        if rule == "required":
            checks.append(F.when(c.isNull(), F.lit(f"{column}_missing")))
        else:
            checks.append(F.when(c.isNotNull() & (c < 0), F.lit(f"{column}_negative")))
    return F.array_compact(F.array(*checks))


def _validate(rows: DataFrame, rules) -> DataFrame:
    cols = [c for c, _ in rules]
    return rows.select(*cols, _errors(rules).alias("errors")).select(
        *cols, (F.size("errors") == 0).alias("valid"), "errors"
    )


def validate_video_stats(rows: DataFrame) -> DataFrame:
    """video_stats rows with ``valid`` and ``errors``."""
    return _validate(rows, VIDEO_STATS_RULES)


def validate_channel_stats(rows: DataFrame) -> DataFrame:
    """channel_stats rows with ``valid`` and ``errors``."""
    return _validate(rows, CHANNEL_STATS_RULES)


def valid_video_stats(rows: DataFrame) -> DataFrame:
    """Only the video_stats rows that pass validation, with their own columns."""
    return validate_video_stats(rows).where("valid").drop("valid", "errors")


def valid_channel_stats(rows: DataFrame) -> DataFrame:
    """Only the channel_stats rows that pass validation, with their own columns."""
    return validate_channel_stats(rows).where("valid").drop("valid", "errors")
