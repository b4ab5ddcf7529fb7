"""Ranks without gathering rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.session import cut_lineage


def global_row_number(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` (which must be total) across the whole DataFrame.

    Rows are range-partitioned and sorted by ``order``; each partition's count gives
    its offset (a table with one row per partition, broadcast back), and a row's
    number is its offset plus its place inside the partition.  The sorted rows are
    checkpointed once (to the shared checkpoint folder), so both uses read the same
    partitions even though range boundaries come from sampling.
    """
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ordered = cut_lineage(ordered.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1).cast("int"))
        .drop("_pid", "_mid", "_idx", "_off")
    )


def rank_top(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (total), numbered 1..k; Spark keeps only k rows per task."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
