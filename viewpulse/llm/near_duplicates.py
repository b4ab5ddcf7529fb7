"""Near-duplicate documents: a Jaccard join on word n-grams by MinHash banding.

Documents with the same text form one node.  Each node's n-gram set gets a MinHash
signature cut into bands; nodes that agree on a band meet in that band's bucket, where
pairs are verified on their full n-gram sets.  The numbers of bands and rows follow from
the similarity asked for and the recall wanted at exactly that similarity.

Buckets that hold the same nodes are verified once, a pair that meets in several buckets
counts in the first of them, and a bucket with many n-grams is cut into parts that are
compared part by part.  Pairs never leave a task: it returns each node's number of links
and one edge towards its group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.components import components
from viewpulse.llm.words import STEP, WORD, WordHashes, mix, ngrams
from viewpulse.session import cut_lineage

#: n-grams that one verification task holds at most in each of the two parts it compares.
PART_NGRAMS = 1_000_000


def band_plan(similarity: float = 0.8, recall: float = 0.999, hashes: int = 100) -> tuple[int, int]:
    """(bands, rows): the most selective bands that find a pair of ``similarity`` with ``recall``."""
    for rows in range(hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows <= hashes:
            return bands, rows
    raise ValueError(f"{hashes} hashes can't reach recall {recall} at similarity {similarity}")


def text_key(text: str = "text"):
    """The key of a whole text; a null text counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))).alias("node")


def _signatures(bands: int, rows: int, words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
        weights = np.array([pow(int(STEP), i, 2**64) for i in range(rows)], np.uint64)
        for batch in batches:
            sizes, buckets = [], []
            for text in batch.column("text").to_pylist():
                grams = ngrams(known.of(WORD.findall(text.lower())), words)
                sizes.append(len(grams))
                if not len(grams):
                    buckets.append([])
                    continue
                least = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
                for i in range(0, len(grams), 2048):
                    np.minimum(least, (grams[i : i + 2048, None] * factors).min(axis=0), out=least)
                keys = (least.reshape(bands, rows) * weights).sum(axis=1, dtype=np.uint64)
                buckets.append(mix(keys + np.arange(bands, dtype=np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("node"), pa.array(sizes, pa.int64()), pa.array(buckets, pa.list_(pa.int64()))],
                ["doc_id", "node", "size", "buckets"],
            )

    return run


def _ngram_sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            sets = [
                np.unique((ngrams(known.of(WORD.findall(text.lower())), words) >> np.uint64(16)).astype("<u4")).tobytes()
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary())], ["node", "grams"])

    return run


def linked_in_block(rows: list[dict], similarity: float) -> list[tuple[bytes, bytes, int]]:
    """(node, node it hangs on, links) of the nodes of one block that have a verified pair.

    A pair counts if this bucket's band is the first that both nodes agree on and, in a
    block of two parts, if its nodes come from different parts.  Links count documents:
    each node stands for its copies.
    """
    rows = list({row["node"]: row for row in rows}.values())
    n, band = len(rows), rows[0]["band"]
    if n < 2:
        return []
    across = rows[0]["low"] != rows[0]["high"]
    sets = [np.frombuffer(row["grams"], "<u4") for row in rows]
    sizes = np.array([len(x) for x in sets])
    copies = np.array([row["copies"] for row in rows])
    parts = np.array([row["part"] for row in rows])
    bands = np.array([row["buckets"] for row in rows])
    _, ids, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(n), sizes)[np.argsort(ids, kind="stable")]
    first = np.cumsum(df) - df
    ends = np.cumsum(sizes)
    links, roots = np.zeros(n, np.int64), np.arange(n)
    for i in range(n - 1):
        own = ids[ends[i] - sizes[i] : ends[i]]
        runs = df[own]
        places = np.repeat(first[own] - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
        shared = np.bincount(holders[places], minlength=n)[i + 1 :]
        near = i + 1 + np.flatnonzero(shared >= similarity * (sizes[i] + sizes[i + 1 :] - shared) - 1e-9)
        near = near[(bands[near] == bands[i]).argmax(axis=1) == band]
        if across:
            near = near[parts[near] != parts[i]]
        if len(near):
            links[i] += copies[near].sum()
            links[near] += copies[i]
            met = np.unique(roots[np.append(near, i)])
            if len(met) > 1:
                roots[np.isin(roots, met)] = met[0]
    return [(rows[i]["node"], rows[roots[i]]["node"], int(links[i])) for i in np.flatnonzero(links)]


def _verify(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare the rows of each block; blocks arrive as consecutive rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, found = None, [], []
        for batch in batches:
            for row in batch.to_pylist():
                if (own := (row["bucket"], row["low"], row["high"])) != key:
                    found += linked_in_block(rows, similarity) if rows else []
                    key, rows = own, []
                rows.append(row)
            if found:
                yield _links_batch(found)
                found = []
        if rows:
            yield _links_batch(linked_in_block(rows, similarity))

    return run


def _links_batch(found: list[tuple[bytes, bytes, int]]) -> pa.RecordBatch:
    nodes, heads, links = zip(*found, strict=True) if found else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.binary()), pa.array(heads, pa.binary()), pa.array(links, pa.int64())], ["node", "head", "links"]
    )


def _duplicate_nodes(docs: DataFrame, similarity: float, words: int) -> tuple[DataFrame, DataFrame]:
    """Signatures (doc_id, node), and nodes (node, first, copies, links, root) where root is null without links."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", text_key(), F.coalesce("text", F.lit("")).alias("text"))
    bands, rows = band_plan(similarity)
    signed = cut_lineage(
        texts.mapInArrow(_signatures(bands, rows, words), f"doc_id {kind}, node binary, size long, buckets array<long>")
    )
    nodes = cut_lineage(
        signed.groupBy("node").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("buckets").alias("buckets")
        )
    )
    met = nodes.select("node", "size", F.posexplode("buckets").alias("band", "bucket"))
    blocks = (
        met.groupBy("bucket")
        .agg(
            F.count("*").alias("n"), F.sum("size").alias("total"), F.min("band").alias("band"),
            F.min("node").alias("least"), F.max("node").alias("most"), F.bit_xor(F.xxhash64("node")).alias("mark"),
        )
        .where("n > 1")
        .groupBy("n", "least", "most", "mark")  # buckets with the same nodes: the first band's stands for all
        .agg(F.min(F.struct("band", "bucket", "total")).alias("kept"))
        .select("kept.*")
    )
    placed = cut_lineage(
        met.select("node", "bucket")
        .join(blocks, "bucket")
        .withColumn("parts", F.ceil(F.col("total") / PART_NGRAMS))
        .withColumn("part", F.expr("pmod(xxhash64(node), parts)"))
        .select("node", "bucket", "band", "part", F.explode(F.expr("sequence(0L, parts - 1)")).alias("other"))
        .select("node", "bucket", "band", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    wanted = nodes.join(placed.select("node").distinct(), "node", "left_semi").select("node", F.col("first").alias("doc_id"))
    chosen = texts.alias("t").join(
        wanted.alias("w"), (F.col("t.node") == F.col("w.node")) & F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")), "left_semi"
    )
    sets = chosen.select("node", "text").mapInArrow(_ngram_sets(words), "node binary, grams binary")
    verified = cut_lineage(
        placed.join(nodes.select("node", "copies", "buckets"), "node")
        .join(sets, "node")
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high")
        .mapInArrow(_verify(similarity), "node binary, head binary, links long")
    )
    roots = components(verified.select("node", "head"))
    linked = (
        verified.groupBy("node").agg(F.sum("links").alias("links"))
        .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    return signed.select("doc_id", "node"), nodes.select("node", "first", "copies").join(linked, "node", "left")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, words: int = 5) -> DataFrame:
    """Classes of near-duplicate ``docs`` (doc_id, text): one row (doc_id, class_id, n_links) for every row.

    Two documents are linked if they have the same text or the Jaccard similarity of their
    sets of ``words``-word n-grams is ``similarity`` or more.  A class holds all documents
    that links connect; ``class_id`` is its least doc_id.  ``n_links`` counts the documents
    linked to this one, copies included.

    Null texts count as empty; a text of fewer words is one n-gram; a text without words is
    linked to equal texts only.  Repeated rows are copies of each other.  Other columns are
    ignored.
    """
    signed, nodes = _duplicate_nodes(docs, similarity, words)
    classes = nodes.where("root is not null").groupBy("root").agg(F.min("first").alias("class_id"))
    found = nodes.join(classes, "root", "left").select(
        "node", F.coalesce("class_id", "first").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return signed.join(found, "node").select("doc_id", "class_id", "n_links")


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8, words: int = 5) -> DataFrame:
    """``docs`` with one document of each class of :func:`near_duplicates`: the least by (doc_id, text key)."""
    _, nodes = _duplicate_nodes(docs, similarity, words)
    best = F.min(F.struct("first", "node")).alias("best")
    kept = nodes.where("root is null").select("first", "node").union(
        nodes.where("root is not null").groupBy("root").agg(best).select("best.first", "best.node")
    ).toDF("__first", "__node")
    keyed = docs.withColumn("__key", text_key())
    one = keyed.join(kept, (F.col("__key") == F.col("__node")) & F.col("doc_id").eqNullSafe(F.col("__first")))
    return one.dropDuplicates(["__key", "__first"]).select(*[F.col(f"`{c}`") for c in docs.columns])
