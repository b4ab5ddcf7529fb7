"""Hourly roll-ups of channel stats, from which the headline figures of any look-back follow.

Distinct channels can't be added up over hours; a sketch of each hour's channels can.  A long
look-back takes whole days where it can, so that it merges a few dozen roll-ups and reads no
stats rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.operators.reports import STORED_TS, with_stored_ts

SUMS = {"videos": "bigint", "engagement": "double", "engagements": "bigint", "likes": "double", "likes_rows": "bigint"}
#: ``hour`` numbers hours since 1970; ``sharp`` marks the rows collected exactly on it.
ROLLUPS_DDL = ", ".join(["hour bigint, sharp boolean, channels binary", *[f"{name} {kind}" for name, kind in SUMS.items()]])
HOUR_MICROS = 3_600_000_000


def hourly_rollups(valid_channel_stats: DataFrame) -> DataFrame:
    """One roll-up for the rows of each hour, counted to the full hour that ends it, and one for those right on it."""
    rows = with_stored_ts(valid_channel_stats).where(F.col(STORED_TS).isNotNull())
    past = F.pmod(F.unix_micros(STORED_TS), F.lit(HOUR_MICROS))
    hour = ((F.unix_micros(STORED_TS) - past) / HOUR_MICROS).cast("bigint") + F.when(past > 0, 1).otherwise(0)
    rows = rows.select("*", hour.alias("hour"), (past == 0).alias("sharp"))
    return rows.groupBy("hour", "sharp").agg(
        F.hll_sketch_agg("channel_id").alias("channels"),
        F.sum("video_count").alias("videos"),
        F.sum("avg_engagement").alias("engagement"),
        F.count("avg_engagement").alias("engagements"),
        F.sum("avg_likes").alias("likes"),
        F.count("avg_likes").alias("likes_rows"),
    )


def _merged(rollups: DataFrame, *keys: str) -> DataFrame:
    return rollups.groupBy(*keys).agg(F.hll_union_agg("channels").alias("channels"), *[F.sum(name).alias(name) for name in SUMS])


def _range(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def _parts() -> Column:
    """The roll-ups of a look-back of ``hours`` up to ``hour``: whole days, the hours around them and its sharp start."""
    first, last = F.col("hour") - F.col("hours") + 1, F.col("hour")
    day, after = F.ceil(first / 24).cast("bigint"), F.floor((last + 1) / 24).cast("bigint")

    def named(kind: str, numbers: Column) -> Column:
        return F.transform(numbers, lambda number: F.struct(F.lit(kind).alias("kind"), number.alias("number")))

    split = F.concat(named("hour", _range(first, day * 24 - 1)), named("day", _range(day, after - 1)), named("hour", _range(after * 24, last)))
    hours = F.when(day < after, split).otherwise(named("hour", _range(first, last)))
    return F.concat(hours, named("sharp", F.array(first - 1)))


def kpi_history(rollups: DataFrame, spans: Sequence[int] = (24, 168, 720)) -> DataFrame:
    """Headline figures at every full hour that has a roll-up, over the last ``spans`` hours each.

    Both ends of a look-back belong to it.  ``rollups`` may hold several for one hour.
    """
    by_hour = _merged(rollups, "hour")
    levels = [
        by_hour.withColumn("kind", F.lit("hour")).withColumnRenamed("hour", "number"),
        _merged(by_hour.withColumn("number", F.floor(F.col("hour") / 24).cast("bigint")), "number").withColumn("kind", F.lit("day")),
        _merged(rollups.where("sharp"), "hour").withColumn("kind", F.lit("sharp")).withColumnRenamed("hour", "number"),
    ]
    levels = levels[0].unionByName(levels[1]).unionByName(levels[2])
    ends = rollups.select("hour").distinct().withColumn("hours", F.explode(F.array(*map(F.lit, spans))))
    parts = ends.select("hour", "hours", F.explode(_parts()).alias("part")).select("hour", "hours", "part.*")
    found = _merged(parts.join(levels, ["kind", "number"]), "hour", "hours")
    return found.select(
        F.timestamp_micros(F.col("hour") * HOUR_MICROS).alias("as_of"),
        "hours",
        F.hll_sketch_estimate("channels").alias("total_channels"),
        F.coalesce("videos", F.lit(0)).alias("total_videos"),
        F.coalesce(F.try_divide("engagement", "engagements"), F.lit(0.0)).alias("avg_engagement"),
        F.coalesce(F.try_divide("likes", "likes_rows"), F.lit(0.0)).alias("avg_likes"),
    )
