"""Document fingerprints from closed syncmers, in built-in expressions only.

A text is read as short chunks that start anew after every blank.  In long runs without
blanks, as in Chinese, code or encoded data, a chunk starts at every character, so that an
insertion shifts none of the others.  A run of SPAN chunks is
an anchor if its chunk with the least hash stands at one of the run's edges.  That depends
on the run alone, so that a passage keeps its anchors wherever it stands.  The fingerprint
keeps the least anchor hashes, and the likeness of two texts is estimated from these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.session import cut_lineage

#: Group 1 is the chunk.  While 16 characters without a blank follow, the next one starts a character later.
CHUNK = r"(?=(\S{1,4}))(?:(?=\S{16})\S|\S{1,4})"
SPAN = 3
#: Anchors that a fingerprint keeps: the likeness then has a standard error of at most 0.045.
KEPT = 128


def with_anchors(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the array ``name``: the anchor that starts at each chunk of ``text``, or null.

    The text's edges count as chunks, so that short texts have anchors too.
    """
    edge = F.array(F.lit(""))
    chunks = F.concat(edge, F.regexp_extract_all(F.col(text), F.lit(CHUNK), F.lit(1)), edge)
    df = df.withColumn("__hashes", F.transform(chunks, lambda x: F.hash(x)))
    after = [f"get(__hashes, i + {k})" for k in range(1, SPAN)]
    anchor = f"""transform(__hashes, (x, i) ->
        if(i <= size(__hashes) - {SPAN} and least(x, {after[-1]}) <= least({", ".join(["x", *after[:-1]])}), hash(x, {", ".join(after)}), null))"""
    return df.withColumn(name, F.expr(anchor)).drop("__hashes")


def with_sketch(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the array ``name``: the KEPT least distinct anchors of ``text``; none for a blank text."""
    df = with_anchors(df, text, "__anchors")
    least = F.slice(F.array_sort(F.array_distinct(F.array_compact("__anchors"))), 1, KEPT)
    blank = F.size("__anchors") <= 2
    return df.withColumn(name, F.when(~blank, least).otherwise(F.array().cast("array<int>"))).drop("__anchors")


def likeness(a: str, b: str) -> Column:
    """The estimated Jaccard similarity of the anchors behind two sketches; 1 if both are empty."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, KEPT)
    shared = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(F.array_union(a, b)) == 0, 1.0).otherwise(shared / F.greatest(F.size(union), F.lit(1)))


def as_text(sketch: str) -> Column:
    """A sketch as hexadecimal text, eight digits for each anchor."""
    return F.array_join(F.transform(sketch, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def _followers(texts: DataFrame) -> DataFrame:
    """(doc_id, mark, need, next_id, next_mark): for each distinct document the next by (doc_id, mark), the first after the last.

    Ids are range-partitioned and followed within each partition; only one row per
    partition passes through one task.
    """
    ids = texts.groupBy("doc_id", "mark").agg(F.first("n_chars").alias("n_chars"))
    ids = cut_lineage(ids.repartitionByRange("doc_id", "mark").withColumn("part", F.spark_partition_id()))
    own = F.struct("doc_id", "mark")
    heads = ids.groupBy("part").agg(F.min(own).alias("head"))
    by_part = Window.orderBy("part")
    first = F.first("head").over(by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select("part", F.coalesce(F.lead("head").over(by_part), first).alias("after"))
    inside = F.lead(own).over(Window.partitionBy("part").orderBy("doc_id", "mark"))
    after = F.coalesce("inside", "after")
    return ids.withColumn("inside", inside).join(F.broadcast(heads), "part").select(
        "doc_id", "mark", F.expr("n_chars div 4").alias("need"), after["doc_id"].alias("next_id"), after["mark"].alias("next_mark")
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every row of ``docs`` (doc_id, text) and of its text with another ending.

    The edited text has its last quarter (rounded down) replaced by as many characters from
    the start of the next document by doc_id, or all it has; the first follows the last.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next, the likeness to the edited text and to the next document.

    A null text counts as empty; blank texts have an empty fingerprint and are alike.  Of
    rows that share a doc_id, equal texts count as one document for what is next, others
    follow in the order of their hash; every row gets a result.
    """
    body = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", body.alias("text")).select("doc_id", F.xxhash64("text").alias("mark"), "text")
    links = cut_lineage(_followers(texts.withColumn("n_chars", F.length("text").cast("long"))))
    givers = links.select(
        F.col("next_id").alias("g_id"), F.col("next_mark").alias("g_mark"), "need", F.col("doc_id").alias("to_id"), F.col("mark").alias("to_mark")
    )
    given = texts.join(givers, F.col("doc_id").eqNullSafe(F.col("g_id")) & (F.col("mark") == F.col("g_mark")))
    given = with_sketch(given, "text", "next_sketch").select("to_id", "to_mark", "need", F.expr("substr(text, 1, need)").alias("ending"), "next_sketch")
    edited = texts.join(
        given.dropDuplicates(["to_id", "to_mark"]), F.col("doc_id").eqNullSafe(F.col("to_id")) & (F.col("mark") == F.col("to_mark"))
    ).withColumn("edited", F.expr("concat(substr(text, 1, length(text) - need), ending)"))
    made = with_sketch(with_sketch(edited, "text", "sketch"), "edited", "edited_sketch")
    return made.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text("sketch").alias("fingerprint"), as_text("edited_sketch").alias("edited_fingerprint"),
        likeness("sketch", "edited_sketch").alias("near_edited"), likeness("sketch", "next_sketch").alias("near_next"),
    )
