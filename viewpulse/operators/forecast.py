"""Where a video's view count will stand a little later, and how well that would have been foretold.

The forecast goes on at the mean rate of the last hours.  The backtest makes the same forecast
from what was known one horizon earlier and sets it beside the count that came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _later(known: str, base: str, hours: Column) -> Column:
    """The count of ``known`` after ``hours`` more at its mean rate since ``base``; at least 0, null without ``base``."""
    views = F.col(f"{known}.views").cast("double")
    passed = (F.unix_micros(F.col(f"{known}.time")) - F.unix_micros(F.col(f"{base}.time"))) / F.lit(3_600_000_000.0)
    rate = (views - F.col(f"{base}.views").cast("double")) / passed
    return F.when(F.col(base).isNotNull(), F.greatest(F.lit(0.0), views + rate * hours))


def forecast_views(flat: DataFrame, horizon_hours: float = 1.0, recent_hours: float = 6.0) -> DataFrame:
    """Per video: its newest count, the count expected ``horizon_hours`` later, and the backtest.

    The rate runs from the first snapshot of the ``recent_hours`` before the newest one; if there
    is none, from the last before these.  A video with a single snapshot is expected to stay as
    it is.  ``predicted_views`` is what the snapshots up to one horizon before the newest would
    have foretold for its time; null if they are fewer than two.  Snapshots of equal time count
    once, with the greatest count.
    """
    horizon = F.expr(f"interval {round(horizon_hours * 3600)} seconds")
    points = flat.where("video_id is not null and event_timestamp is not null and view_count is not null")
    points = points.groupBy("video_id", F.col("event_timestamp").alias("time")).agg(F.max("view_count").alias("views"))
    point = F.struct("time", "views")

    last = points.groupBy("video_id").agg(F.max(point).alias("last"))
    early = F.col("time") <= F.col("last.time") - horizon
    known = points.join(last, "video_id").where(early).groupBy("video_id").agg(F.max(point).alias("known"))
    ends = last.join(known, "video_id", "left")

    def base(end: str) -> Column:
        """The point from which the rate up to ``end`` runs."""
        since = F.col(f"{end}.time") - F.expr(f"interval {round(recent_hours * 3600)} seconds")
        recent = F.min(F.when((F.col("time") >= since) & (F.col("time") < F.col(f"{end}.time")), point))
        return F.coalesce(recent, F.max(F.when(F.col("time") < since, point)))

    bases = points.join(ends, "video_id").groupBy("video_id").agg(base("last").alias("last_base"), base("known").alias("known_base"))
    gap = (F.unix_micros(F.col("last.time")) - F.unix_micros(F.col("known.time"))) / F.lit(3_600_000_000.0)
    still = F.greatest(F.lit(0.0), F.col("last.views").cast("double"))
    return ends.join(bases, "video_id").select(
        "video_id",
        F.col("last.time").alias("last_time"),
        F.col("last.views").alias("last_views"),
        F.coalesce(_later("last", "last_base", F.lit(float(horizon_hours))), still).alias("forecast_views"),
        F.col("known.views").alias("known_views"),
        _later("known", "known_base", gap).alias("predicted_views"),
    )
