"""A stored word index of video titles, kept up to date with added payloads.

Each word has postings: the videos whose title holds it, how often, and the title's length.
They lie in folders by the word's hash, so that a search reads the folders of its words and no
titles.  An update writes the postings of new and changed titles, and an empty posting for each
word that a changed title lost; of a word's postings for one video the latest counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.text import title_tokens
from viewpulse.operators.search import latest_titled
from viewpulse.sinks.batches import BATCH_COL, latest_per_key, read_batches, write_batch

BUCKETS = 64
POSTINGS_DDL = "token string, video_id string, title string, times int, length int, bucket int"
TITLES_DDL = "id string, fetched_at timestamp, title string"
#: How the ranking weighs repeated words and long titles.
K1, B = 1.2, 0.75


def _bucket() -> Column:
    return F.pmod(F.xxhash64("token"), F.lit(BUCKETS)).cast("int").alias("bucket")


def _counted(titles: DataFrame, title: str) -> DataFrame:
    """A row for each different word of ``title``, with its number and that of all words."""
    tokens = titles.withColumn("_tokens", title_tokens(F.col(title))).where(F.size("_tokens") > 0)
    rows = tokens.select("id", F.size("_tokens").alias("length"), F.explode("_tokens").alias("token"))
    return rows.groupBy("id", "token", "length").agg(F.count("*").cast("int").alias("times"))


def add_titles(payloads: DataFrame, index: str, batch_id: int) -> None:
    """Bring the index at the folder ``index`` up to date with ``payloads``; a repeated batch changes nothing."""
    spark = payloads.sparkSession
    known = read_batches(spark, f"{index}/titles", TITLES_DDL).where(F.col(BATCH_COL) < batch_id)
    known = latest_per_key(known, ["id"], [BATCH_COL]).select("id", F.col("fetched_at").alias("old_time"), F.col("title").alias("old_title"))
    newer = "old_time is null or fetched_at > old_time or (fetched_at = old_time and title < old_title)"
    rows = latest_titled(payloads).join(known, "id", "left").where(newer)
    write_batch(rows.select("id", "fetched_at", "title", "old_title"), f"{index}/titles", batch_id)

    written = read_batches(spark, f"{index}/titles", f"{TITLES_DDL}, old_title string").where(F.col(BATCH_COL) == batch_id)
    changed = written.where("old_title is null or title <> old_title").drop(BATCH_COL)
    new, old = _counted(changed, "title"), _counted(changed, "old_title")
    both = new.join(old.select("id", "token", F.col("length").alias("old_length")), ["id", "token"], "full")
    postings = both.join(changed.select("id", "title"), "id").select(
        "token", F.col("id").alias("video_id"), "title", F.coalesce("times", F.lit(0)).alias("times"), F.coalesce("length", F.lit(0)).alias("length"), _bucket()
    )
    write_batch(postings, f"{index}/postings", batch_id, partition_by=["bucket"])

    words = [F.greatest(F.coalesce(F.size(title_tokens(F.col(t))), F.lit(0)), F.lit(0)) for t in ("title", "old_title")]
    sizes = changed.select(words[0].alias("new"), words[1].alias("old")).agg(
        (F.count_if(F.col("new") > 0) - F.count_if(F.col("old") > 0)).alias("titles"),
        F.coalesce(F.sum(F.col("new") - F.col("old")), F.lit(0)).alias("words"),
    )
    write_batch(sizes, f"{index}/sizes", batch_id)


def _postings(spark: SparkSession, index: str, words: DataFrame) -> DataFrame:
    """The current postings of ``words`` (token); only the folders that may hold them are read."""
    wanted = words.select("token").distinct().withColumn("bucket", _bucket())
    folders = [row.bucket for row in wanted.select("bucket").distinct().collect()]
    found = read_batches(spark, f"{index}/postings", POSTINGS_DDL).where(F.col("bucket").isin(folders))
    found = found.join(F.broadcast(wanted), ["bucket", "token"])
    return latest_per_key(found, ["token", "video_id"], [BATCH_COL]).where("times > 0")


def _phrase_words(phrases: DataFrame) -> DataFrame:
    return phrases.select("phrase_id", F.explode(F.array_distinct(title_tokens(F.col("phrase")))).alias("token"))


def rank_titles(phrases: DataFrame, index: str) -> DataFrame:
    """Videos whose title holds a word of a phrase, scored by relevance: (phrase_id, video_id, title, matched, score).

    A word counts the more, the fewer titles hold it, the more often this one does and the
    shorter this one is.  ``phrases`` (phrase_id, phrase) are a search's few phrases, which
    every task gets.
    """
    spark = phrases.sparkSession
    words = _phrase_words(phrases)
    postings = _postings(spark, index, words)
    holders = postings.groupBy("token").agg(F.count("*").alias("holders"))
    sizes = read_batches(spark, f"{index}/sizes", "titles long, words long").agg(F.sum("titles").alias("titles"), F.sum("words").alias("words"))
    rarity = F.log(1 + (F.col("titles") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    long = 1 - B + B * F.col("length") / (F.col("words") / F.col("titles"))
    scored = postings.join(holders, "token").join(F.broadcast(sizes)).select(
        "token", "video_id", "title", (rarity * (K1 + 1) * F.col("times") / (F.col("times") + K1 * long)).alias("score")
    )
    return scored.join(F.broadcast(words), "token").groupBy("phrase_id", "video_id", "title").agg(
        F.count("*").cast("int").alias("matched"), F.sum("score").alias("score")
    )


def find_titles(spark: SparkSession, index: str, query: str, mode: str = "all") -> DataFrame:
    """Videos whose title holds all, or any, of the query's words, from the index alone: (video_id, title)."""
    words = _phrase_words(spark.range(1).select(F.col("id").alias("phrase_id"), F.lit(query).alias("phrase")))
    found = _postings(spark, index, words).groupBy("video_id", "title").agg(F.count("*").alias("matched"))
    needed = words.agg(F.count("*").alias("needed"))
    return found.join(F.broadcast(needed)).where("matched = needed" if mode == "all" else "matched > 0").select("video_id", "title")
