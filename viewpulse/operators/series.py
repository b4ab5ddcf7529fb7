"""Consecutive-snapshot changes within each video's time series.

A plain ``lag`` over ``partitionBy(video)`` would put a video holding a large share of
all snapshots into one task.  Rows are instead split by key and time bucket: ``lag``
runs inside each bucket, and the first row of a bucket takes the last row of the
key's previous non-empty bucket, found by a scan over bucket keys (one row per key and
bucket, so bounded by the time span rather than the data).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTERS = ["view_count", "like_count", "comment_count"]


def with_previous(rows: DataFrame, key: str, time_col: str, order: list[str], payload: list[str], bucket: str = "1 hour") -> DataFrame:
    """Add ``_prev``: the struct(time_col, *payload) of the preceding row of the same key.

    ``order`` (starting with ``time_col``) must order rows totally enough that ties are
    harmless: identical rows may come in either order.
    """
    snap = F.struct(*[F.col(c) for c in [time_col, *payload]])
    r = rows.where(F.col(key).isNotNull() & F.col(time_col).isNotNull()).withColumn("_b", F.window(time_col, bucket).start)
    in_bucket = Window.partitionBy(key, "_b").orderBy(*order)
    r = r.withColumn("_snap", snap).withColumn("_lag", F.lag("_snap", 1).over(in_bucket))
    last = r.groupBy(key, "_b").agg(F.max_by(F.col("_snap"), F.struct(*[F.col(c) for c in order])).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(key, "_b", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    return (
        r.join(carry, [key, "_b"], "left")
        .withColumn("_prev", F.coalesce(F.col("_lag"), F.col("_carry")))
        .drop("_b", "_snap", "_lag", "_carry")
    )


def snapshot_growth(history: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Per history row: the previous snapshot's time, counter deltas and views per hour since it.

    The first snapshot of a video has no previous one (nulls).  Deltas can be negative
    when a counter falls between snapshots; equal times give a null hourly rate.
    """
    flat = history.select(
        "video_id", "timestamp", *[F.col(f"statistics.{c}").alias(c) for c in COUNTERS]
    )
    joined = with_previous(flat, "video_id", "timestamp", ["timestamp", *COUNTERS], COUNTERS, bucket)
    elapsed = (F.unix_micros("timestamp") - F.unix_micros(F.col("_prev.timestamp"))) / F.lit(1_000_000.0)

    names = {"view_count": "views_delta", "like_count": "likes_delta", "comment_count": "comments_delta"}

    def delta(c: str) -> Column:
        return (F.col(c) - F.col(f"_prev.{c}")).alias(names[c])

    return joined.select(
        "video_id",
        "timestamp",
        F.col("_prev.timestamp").alias("previous_timestamp"),
        *[delta(c) for c in COUNTERS],
        elapsed.alias("elapsed_seconds"),
        F.when(elapsed > 0, (F.col("view_count") - F.col("_prev.view_count")) / (elapsed / F.lit(3600.0))).alias("views_per_hour"),
    )
