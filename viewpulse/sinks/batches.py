"""Batch-partitioned Parquet tables.

Plain Parquet has no MERGE, so an upsert is written merge-on-read: every write
(a micro-batch or a batch job) replaces only its own ``batch_id`` partition,
and readers resolve the current row per key from all partitions.  Replaying a
batch rewrites the same partition with the same rows, so replays are harmless,
and a write that fails midway commits nothing.  :func:`compact` rewrites the
resolved rows into a new folder when the number of batches grows.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"
#: Micro-batches of a stream have ids below this, batch jobs have ids above it.
FIRST_JOB_ID = 1 << 40
#: Files that one batch adds to a partition at most, where a table is partitioned by more than its batches.
PARTITION_FILES = 8


def job_batch_id() -> int:
    """A new id for a batch job's write: the time in microseconds, so that later writes have greater ids."""
    return time.time_ns() // 1000


def write_batch(df: DataFrame, path: str, batch_id: int | Column, partition_by: list[str] | None = None) -> None:
    """Replace the rows of ``batch_id`` in the table at ``path`` with ``df``.

    With ``partition_by``, rows first move to the few tasks that write their partition: a batch
    adds at most :data:`PARTITION_FILES` files to each.
    """
    parts = [*(partition_by or []), BATCH_COL]
    rows = df.withColumn(BATCH_COL, (batch_id if isinstance(batch_id, Column) else F.lit(int(batch_id))).cast("bigint"))
    if partition_by:
        rows = rows.repartition(*partition_by, F.pmod(F.xxhash64(*df.columns), F.lit(PARTITION_FILES)))
    (
        rows
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def rebuild_table(df: DataFrame, path: str) -> int:
    """Supersede every earlier batch of the table at ``path`` with ``df``, deleting nothing.

    ``df`` is written as the next batch and its id is recorded in ``<path>_rebuilds``;
    :func:`read_batches` then ignores batches older than the latest rebuild.  Returns
    the new batch id.
    """
    spark = df.sparkSession
    streamed = None
    if _has_data(spark, path):
        streamed = spark.read.parquet(path).where(F.col(BATCH_COL) < FIRST_JOB_ID).agg(F.max(BATCH_COL)).first()[0]
    batch_id = job_batch_id()
    write_batch(df, path, batch_id)
    marker = (batch_id, -1 if streamed is None else streamed)
    spark.createDataFrame([marker], f"{BATCH_COL} bigint, last_streamed bigint").write.mode("append").parquet(f"{path}_rebuilds")
    return batch_id


def _has_data(spark: SparkSession, path: str) -> bool:
    """Whether any Parquet file exists under ``path``, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All batches of a table, with the ``batch_id`` column; empty when nothing was written."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    full = T.StructType([f for f in schema.fields if f.name != BATCH_COL] + [T.StructField(BATCH_COL, T.LongType())])
    if not _has_data(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    if _has_data(spark, f"{path}_rebuilds"):
        last = spark.read.parquet(f"{path}_rebuilds").agg(F.max(F.struct(BATCH_COL, "last_streamed"))).first()[0]
        streamed_since = (F.col(BATCH_COL) > last.last_streamed) & (F.col(BATCH_COL) < FIRST_JOB_ID)
        df = df.where((F.col(BATCH_COL) >= last[BATCH_COL]) | streamed_since)
    return df.select(*[f.name for f in full.fields])


def latest_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per ``key``, as a partial-aggregating ``max_by``."""
    payload = [c for c in rows.columns if c not in key]
    won = rows.groupBy(*key).agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_w"))
    return won.select(*key, "_w.*")
