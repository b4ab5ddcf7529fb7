"""Session settings and shared-storage helpers.

All jobs compute in UTC.  Durable outputs (keyed tables, streaming
checkpoints, lineage cuts) live under the shared folder the cluster names in
``spark.checkpoint.dir``; only when that setting is unset (local runs, tests)
does :func:`shared_dir` fall back to a fresh local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Make the session compute and format times in UTC, as every job expects.

    JSON objects with a repeated key are valid; without the second setting they fail to parse.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


# Settings for large clusters (hundreds of executors, tens of terabytes of messages).
# Shuffle partitions start high and adaptive execution coalesces them to ~256 MB;
# skewed joins are split; streaming state lives in RocksDB so that large key spaces
# spill to local disk instead of the JVM heap.
CLUSTER_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def cluster_builder(builder: SparkSession.Builder | None = None) -> SparkSession.Builder:
    """A session builder carrying :data:`CLUSTER_SETTINGS` (set ``spark.checkpoint.dir`` too)."""
    builder = builder or SparkSession.builder
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    return builder


def local_session(
    app: str = "viewpulse", cores: int | str = "*", shuffle_partitions: int = 8, checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session for development and tests (UI off, UTC, AQE on)."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for durable job state.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset, a new
    local folder is made and recorded in the session, which is only suitable
    for single-machine runs.
    """
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
        path = tempfile.mkdtemp(prefix="viewpulse-")
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/viewpulse/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")
