"""Batch readers of the stored tables.

Tables are Parquet files or folders named ``<name>.parquet`` under a data folder.
Reads are lazy, so filters and column selections reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(data_dir, name))


def table_scan(documents: DataFrame, collection: str) -> DataFrame:
    """All stored documents of one collection, unparsed and unchanged."""
    return documents.where(F.col("collection") == F.lit(collection)).select(
        "doc_key", "collection", "body"
    )
