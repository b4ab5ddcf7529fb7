"""Exact copies among documents that arrive in batches, each kept as an immutable snapshot.

A batch's own copies are grouped first: one row for each different text.  Their digests are
then screened by the static filters of the earlier snapshots.  A digest that no filter holds is
new, and its text is never looked up; the others are joined with the snapshot's texts and
compared byte by byte.  The batch becomes a snapshot of its own: its texts, their filters and
where each text was first seen.  A run that was stopped goes on after its last snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.fuse_filters import FuseFilter, build_filter
from viewpulse.session import run_dir

#: Digests of one filter, on average.
FILTER_DIGESTS = 100_000
#: Parts into which the documents of one text are dealt when they learn their group.
SALTS = 16


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _digest() -> Column:
    return F.unhex(F.sha2(_text(), 256))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket")


def _keys(digests: pd.Series) -> np.ndarray:
    """The first eight bytes of each digest."""
    return np.frombuffer(b"".join(digest[:8] for digest in digests), ">u8").astype(np.uint64)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    if rows["digest"].duplicated().any():
        raise ValueError("two different texts have the same SHA-256 digest")
    made = build_filter(_keys(rows["digest"]))
    return pd.DataFrame({"bucket": [rows["bucket"].iat[0]], "seed": [made.seed], "segment": [made.segment], "slots": [made.slots]})


def _passing(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    if rows.empty or filters.empty:
        return pd.DataFrame({"digest": []})
    row = filters.iloc[0]
    return rows.loc[FuseFilter(int(row["seed"]), int(row["segment"]), row["slots"]).holds(_keys(rows["digest"])), ["digest"]]


def _seen_in(spark: SparkSession, texts: DataFrame, snapshot: str) -> DataFrame:
    """Digests of the ``texts`` (digest, text) that ``snapshot`` holds too."""
    filters = spark.read.parquet(f"{snapshot}/filters")
    buckets = max(1, filters.count())
    digests = texts.select("digest", _bucket(buckets)).groupBy("bucket")
    suspects = digests.cogroup(filters.groupBy("bucket")).applyInPandas(_passing, "digest binary")
    stored = spark.read.parquet(f"{snapshot}/texts").select("digest", F.col("text").alias("stored"))
    return texts.join(suspects, "digest").join(stored, "digest").where("text = stored").select("digest")


def add_snapshot(docs: DataFrame, snapshot: str, earlier: Sequence[str] = ()) -> None:
    """Store the texts of ``docs`` (doc_id, text) in the new folder ``snapshot``.

    ``earlier`` names the snapshots made before, oldest first and always in the same order.
    """
    spark = docs.sparkSession
    grouped = docs.select("doc_id", _text().alias("text"), _digest().alias("digest")).groupBy("digest", "text")
    grouped.agg(F.max("doc_id").alias("newest"), F.count("*").alias("copies")).write.parquet(f"{snapshot}/texts")
    texts = spark.read.parquet(f"{snapshot}/texts")

    buckets = -(-texts.count() // FILTER_DIGESTS) or 1
    filters = texts.select("digest", _bucket(buckets)).groupBy("bucket")
    filters.applyInPandas(_build, "bucket int, seed int, segment int, slots binary").write.parquet(f"{snapshot}/filters")

    sightings = texts.select("digest", "newest", "copies", F.lit(len(earlier)).alias("home"))
    if earlier:
        known = [_seen_in(spark, texts.select("digest", "text"), s).withColumn("first", F.lit(i)) for i, s in enumerate(earlier)]
        first = reduce(DataFrame.union, known).groupBy("digest").agg(F.min("first").alias("first"))
        sightings = sightings.join(first, "digest", "left").withColumn("home", F.coalesce("first", "home")).drop("first")
    sightings.write.parquet(f"{snapshot}/sightings")


def copies_in(docs: DataFrame, snapshots: Sequence[str]) -> DataFrame:
    """The group of every row of ``docs``, whose texts ``snapshots`` hold: see :func:`exact_copies`."""
    sightings = docs.sparkSession.read.parquet(*[f"{s}/sightings" for s in snapshots])
    groups = sightings.groupBy("digest").agg(
        F.max("newest").alias("keep_id"), F.sum("copies").alias("group_size"), (F.min("home") < F.max("home")).alias("clash")
    )
    clash = F.raise_error(F.lit("two different texts have the same SHA-256 digest")).cast("long")
    groups = groups.withColumn("group_size", F.when(F.col("clash"), clash).otherwise(F.col("group_size"))).drop("clash")
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    groups = groups.where("group_size > 1").withColumn("salt", salts)
    rows = docs.select("doc_id", _digest().alias("digest")).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    found = rows.join(groups, ["digest", "salt"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Groups of equal texts in ``docs`` (doc_id, text): (doc_id, keep_id, group_size, kept, text_sha256) for every row.

    Texts are equal if all their bytes are.  Of equal texts, the row with the largest doc_id
    stays.  The table is taken in ``batches`` by doc_id, so that only a part of the texts moves
    at once; their number doesn't change the result.

    Null texts count as empty.  Repeated rows are copies of each other, and rows that repeat
    both id and text are all marked as kept if one is.  A row without id stays only if its
    whole group has none.  An empty table gives no rows; other columns are ignored.  Two
    different texts with the same SHA-256 digest end the job with an error.
    """
    folder = run_dir(docs.sparkSession, "exact_copies")
    snapshots: list[str] = []
    for batch in range(batches):
        part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch)
        add_snapshot(part, f"{folder}/{batch}", snapshots)
        snapshots.append(f"{folder}/{batch}")
    return copies_in(docs, snapshots)
