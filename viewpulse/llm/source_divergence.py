"""Which terms set a source apart from the rest of its language, and how far sources differ.

A term's share in a group of documents depends on nothing but its count there, and its
divergence from the language on two counts.  Terms are therefore grouped into cells of
(count in the source, count in the language).  The divergence is worked out once for each
cell; cells are ranked by it, those of equal value together, until they hold as many terms as
the report wants, and only these cells are expanded into terms, in UTF-8 order.

Documents are counted where they are read, so that counts are shuffled and never words.
Pairs of sources are compared in tiles, a share of the terms against a block of sources.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.session import run_dir

#: Lower-cases A-Z and turns every other ASCII character that is no letter into a blank.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
#: Bytes of a text that are split into terms at once, and bytes of terms that a task holds.
SLICE_BYTES = 1_000_000
HELD_BYTES = 64_000_000
#: Terms and sources that one tile compares.
TILE_TERMS = 4_096
TILE_SOURCES = 128

COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()), ("docs", pa.int64())])
GROUP = ["lang", "source"]


def _terms(text: bytes) -> Iterator[list[bytes]]:
    text, start = text.translate(LETTERS), 0
    while start < len(text):
        end = text.find(b" ", start + SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each group's terms; a row without a term stands for the group itself."""
    groups: dict = defaultdict(lambda: (Counter(), Counter()))
    held = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (found, docs) in groups.items():
            n = len(found) + 1
            columns = [[lang] * n, [source] * n, [None, *found], [0, *found.values()], [0, *(docs[term] for term in found)]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, COUNTS)], schema=COUNTS)
        groups.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(name).to_pylist() for name in ("lang", "source", "text"))):
            found, docs = groups[lang, source]
            seen: set[bytes] = set()
            for terms in _terms(text):
                seen.update(terms)
                found.update(terms)
            new = seen.difference(docs)
            docs.update(seen)
            held += sum(map(len, new)) + 200 * len(new)
            if held > HELD_BYTES:
                yield from counted()
                held = 0
    yield from counted()


def term_counts(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Counts ``n`` per (lang, source, term) and ``total`` per (lang, term) of terms in ``min_docs`` documents of a lang.

    Every group has one more row, without a term.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in GROUP],
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    counts = texts.mapInArrow(_count_batches, "lang string, source string, term binary, n long, docs long")
    counts = counts.repartition("lang", "term").groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    counts = counts.withColumn("total", F.sum("n").over(term)).withColumn("docs", F.sum("docs").over(term))
    return counts.where((F.col("docs") >= min_docs) | F.col("term").isNull()).drop("docs")


def _share(count: str | Column, size: str) -> Column:
    """Smoothed share of a term in billionths: exact, as its numerator may pass 64 bits."""
    count = F.col(count) if isinstance(count, str) else count
    above = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    below = F.greatest(F.col(size) + 2 * F.col("terms"), F.lit(1)).cast("decimal(20,0)")
    return F.lit(1).cast("long") + F.call_function("div", above, below)


def _divergence(p: str, q: str) -> Column:
    difference = F.col(p) - F.col(q)
    return F.call_function("div", difference * difference, F.col(p) + F.col(q))


def _groups(counts: DataFrame) -> DataFrame:
    """Every (lang, source) with its size, that of its lang, the lang's number of terms and a number within the lang."""
    langs = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.sum("n").alias("lang_size"), F.count("term").alias("terms")
    )
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sizes = counts.groupBy(*GROUP).agg(F.sum("n").alias("size"))
    return sizes.join(langs, "lang").withColumn("number", number).withColumn("none", _share(F.lit(0), "size"))


def distinctive_terms(counts: DataFrame, groups: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` terms of each group whose share exceeds the lang's: (lang, source, item, value, rank)."""
    used = counts.where("n > 0")
    cell = [*GROUP, "n", "total"]
    cells = used.groupBy(*cell).agg(F.count("*").alias("members")).join(groups, GROUP)
    cells = cells.withColumn("p", _share("n", "size")).withColumn("q", _share("total", "lang_size")).where("p > q")
    cells = cells.withColumn("value", _divergence("p", "q"))

    falling = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    values = cells.groupBy(*GROUP, "value").agg(F.sum("members").alias("members"))
    values = values.withColumn("place", F.row_number().over(falling)).where(F.col("place") <= top)
    before = F.sum("members").over(falling.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("members")
    values = values.withColumn("before", before).where(F.col("before") < top)

    chosen = cells.join(values.select(*GROUP, "value"), [*GROUP, "value"]).select(*cell, "value")
    place = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "term"))
    found = used.join(chosen, cell).withColumn("rank", place).where(F.col("rank") <= top)
    return found.select(*GROUP, F.col("term").cast("string").alias("item"), "value", "rank")


def _compare_sources(rows: pd.DataFrame) -> pd.DataFrame:
    """Summed divergence of the pairs of one tile; rows without a term carry a group's share of unseen terms."""
    low, high = int(rows["low"].iat[0]), int(rows["high"].iat[0])
    is_group = rows["term"].isna()
    groups, found = rows[is_group].sort_values("number"), rows[~is_group]
    numbers, blocks = groups["number"].to_numpy(), groups["own"].to_numpy()
    row, terms = pd.factorize(found["term"])
    shares = np.repeat(groups["share"].to_numpy(np.int64)[:, None], len(terms), axis=1)
    shares[np.searchsorted(numbers, found["number"]), row] = found["share"]
    pairs = []
    for i in np.flatnonzero(blocks == low):
        others = np.flatnonzero((blocks == high) & (numbers > numbers[i]))
        for j in others:
            difference = shares[i] - shares[j]
            pairs.append((int(numbers[i]), int(numbers[j]), int((difference * difference // (shares[i] + shares[j])).sum())))
    out = pd.DataFrame(pairs, columns=["number", "other", "value"])
    return out.assign(lang=rows["lang"].iat[0], seen=len(terms))


def source_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed divergence of each two sources of a lang over all its terms: (lang, source, item, value, rank)."""
    parts = F.expr(f"cast(terms div {TILE_TERMS} + 1 as int)")
    blocks = (F.max("number").over(Window.partitionBy("lang")) / TILE_SOURCES).cast("int")
    groups = groups.withColumn("parts", parts).withColumn("blocks", blocks)
    found = counts.where("n > 0").join(groups, GROUP).select(
        "lang", "number", "blocks", "term", _share("n", "size").alias("share"), F.pmod(F.xxhash64("term"), "parts").cast("int").alias("part")
    )
    unseen = groups.select(
        "lang", "number", "blocks", F.lit(None).cast("binary").alias("term"), F.col("none").alias("share"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
    )
    tiles = found.unionByName(unseen).withColumn("own", (F.col("number") / TILE_SOURCES).cast("int"))
    tiles = tiles.withColumn("block", F.explode(F.sequence(F.lit(0), "blocks")))
    tiles = tiles.withColumn("low", F.least("own", "block")).withColumn("high", F.greatest("own", "block")).drop("blocks", "block")
    compared = tiles.groupBy("lang", "part", "low", "high").applyInPandas(
        _compare_sources, "lang string, number int, other int, value long, seen long"
    )
    sums = compared.groupBy("lang", "number", "other").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))

    one = groups.select("lang", "number", "source", "none", "terms")
    two = groups.select("lang", F.col("number").alias("other"), F.col("source").alias("item"), F.col("none").alias("other_none"))
    both = sums.join(one, ["lang", "number"]).join(two, ["lang", "other"])
    both = both.withColumn("value", F.col("value") + (F.col("terms") - F.col("seen")) * _divergence("none", "other_none"))
    both = both.select("lang", "source", "item", "value").union(both.select("lang", "item", "source", "value"))
    place = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    return both.withColumn("rank", place)


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Audit of the sources of ``docs`` (text, lang, source): (lang, source, part, item, value, rank).

    Terms are runs of letters, A-Z in lower case, every character beyond ASCII counting as a
    letter.  Each lang keeps the terms that ``min_docs`` of its documents hold.  A group, all
    documents of a (lang, source), or a whole lang gives a term that occurs n times in it the
    share ``1 + floor(10^9 (n + 2) / (size + 2 terms))``.  Two shares p and q diverge by
    ``floor((p - q)^2 / (p + q))``.

    Part ``pair`` sums the divergence from each other source of the lang over all kept terms.
    Part ``term`` has the ``top`` terms whose share in the group exceeds that in the lang.
    Ranks go by falling value, then item.

    Null texts, langs and sources count as empty; repeated rows count each time.  A group
    without kept terms still has its pairs.  An empty table gives no rows; other columns are
    ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "source_divergence")
    term_counts(docs, min_docs).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    _groups(counts).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    pairs, terms = source_distances(counts, groups), distinctive_terms(counts, groups, top)
    columns = [*GROUP, "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(terms.withColumn("part", F.lit("term")).select(columns))
