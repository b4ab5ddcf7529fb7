"""Pack documents into fixed token windows, neighbours by content together.

Token ids are computed once and stored.  Documents are then dealt to shards of bounded
token count by content: a tree of two-way splits, learned from a sample, leads documents
with the same rare terms to the same shard.  Each shard builds a BM25 inverted index over its token ids, with document
frequencies of the whole corpus; a seed document's best unused neighbours fill the rest of
its window.  The document that no longer fits is cut and seeds the next window, so that
only a shard's last window can stay short.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.tokens import token_ids
from viewpulse.session import run_dir

WINDOW = 2048
#: Tokens of a shard on average: its index then takes a few tens of MB.
SHARD_TOKENS = 2_000_000
#: Documents sampled for each shard, and at least: 256 bytes each on the driver.
SHARD_SAMPLE, LEAST_SAMPLE = 64, 4000
#: Length of the vectors that documents are compared by when they are dealt to shards.
DIMENSIONS = 64
#: Terms in more than this part of a shard's documents are scored by a matrix: it has at most ten cells for each posting.
FREQUENT = 0.1
PIECES = "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Distinct:
    """The distinct terms of a document in order: each where it stands last, so that only those are sorted."""

    def __init__(self):
        self.last = np.zeros(2**16, np.int32)

    def of(self, ids: np.ndarray) -> np.ndarray:
        ids, places = ids.astype(np.intp), np.arange(len(ids), dtype=np.int32)
        self.last[ids] = places
        return np.sort(ids[self.last[ids] == places])


class ContentVectors:
    """Unit vectors of documents: random projections of their terms' weights."""

    def __init__(self, idf: np.ndarray):
        signs = np.random.default_rng(0).integers(0, 2, (len(idf), DIMENSIONS), np.int8)
        self.terms = (signs * 2 - 1) * idf.astype(np.float32)[:, None]
        self.distinct = Distinct()

    def of(self, docs: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(docs), DIMENSIONS), np.float32)
        for row, ids in zip(out, docs, strict=True):
            row += self.terms.take(self.distinct.of(ids), 0).sum(0)
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


class ShardTree(NamedTuple):
    """Two-way splits by a plane each; a child below 0 is the leaf ``-1 - child``."""

    planes: np.ndarray
    limits: np.ndarray
    children: np.ndarray
    first: np.ndarray  # of each leaf's shards
    parts: np.ndarray  # their number: more than one if a leaf's documents are too much for a shard

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        at = np.zeros(len(vectors), np.int64) if len(self.planes) else np.full(len(vectors), -1)
        while len(rows := np.flatnonzero(at >= 0)):
            nodes = at[rows]
            side = np.einsum("ij,ij->i", vectors[rows], self.planes[nodes]) > self.limits[nodes]
            at[rows] = self.children[nodes, side.astype(int)]
        return -1 - at


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, float] | None:
    """The plane between the two clusters of ``vectors``; None if they are all alike."""
    a = vectors[np.argmin(vectors @ vectors[0])]
    b = vectors[np.argmin(vectors @ a)]
    for _ in range(8):
        plane, limit = b - a, float((b - a) @ (a + b)) / 2
        side = vectors @ plane > limit
        if side.all() or not side.any():
            return None
        a, b = vectors[~side].mean(0), vectors[side].mean(0)
    return plane, limit


def shard_tree(vectors: np.ndarray, tokens: np.ndarray, shard_tokens: float) -> ShardTree:
    """Shards of at most about ``shard_tokens`` for documents like the sampled ones, which stand for ``tokens`` each.

    Groups are split until they fit; small neighbouring ones then share a shard.
    """
    planes, limits, children, sizes = [], [], [], []
    todo = [(np.arange(len(vectors)), None)]
    while todo:
        rows, parent = todo.pop()
        size = float(tokens[rows].sum())
        split = _halves(vectors[rows]) if size > shard_tokens else None
        here = len(planes) if split else -1 - len(sizes)
        if parent:
            children[parent[0]][parent[1]] = here
        if split:
            side = vectors[rows] @ split[0] > split[1]
            planes.append(split[0])
            limits.append(split[1])
            children.append([0, 0])
            todo += [(rows[side], (here, 1)), (rows[~side], (here, 0))]
        else:
            sizes.append(size)
    first, parts, shard, filled = [], [], 0, 0.0
    for size in sizes:
        if filled and filled + size > shard_tokens:
            shard, filled = shard + 1, 0.0
        first.append(shard)
        parts.append(max(1, math.ceil(size / shard_tokens)))
        shard, filled = shard + parts[-1] - 1, filled + size / parts[-1]
    return ShardTree(
        np.array(planes, np.float32).reshape(-1, vectors.shape[1]), np.array(limits, np.float32),
        np.array(children, np.int64).reshape(-1, 2), np.array(first), np.array(parts),
    )


class ShardIndex:
    """BM25 over the token ids of a shard's documents.

    Terms that many documents hold have a column of a matrix, the others a list of their holders.
    """

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, k1: float = 1.2, b: float = 0.75):
        mean = max(1.0, sum(map(len, docs)) / max(1, len(docs)))
        # One sort finds the distinct terms of all documents.
        kind = np.uint32 if len(docs) <= 2**16 else np.int64
        keys = np.repeat(np.arange(len(docs), dtype=kind) << 16, [len(ids) for ids in docs]) | np.concatenate(docs)
        keys, counts = np.unique(keys, return_counts=True)
        holders, terms = (keys >> 16).astype(np.int64), (keys & 0xFFFF).astype(np.int64)
        norms = np.array([k1 * (1 - b + b * len(ids) / mean) for ids in docs])[holders]
        # Multiples of 2^-30 have exact sums in any order, so that equal documents have equal scores.
        weights = np.round(idf[terms] * counts * (k1 + 1) / (counts + norms) * 2**30) / 2**30
        columns = np.full(len(idf), -1)
        frequent = np.flatnonzero(np.bincount(terms, minlength=len(idf)) > FREQUENT * len(docs))
        columns[frequent] = np.arange(len(frequent))
        inside = columns[terms] >= 0
        self.rows, self.matrix = np.arange(len(docs)), np.zeros((len(docs), len(frequent)))
        self.matrix[holders[inside], columns[terms[inside]]] = weights[inside]
        ends = np.arange(1, len(docs))
        self.columns = np.split(columns[terms[inside]], np.searchsorted(holders[inside], ends))
        holders, terms, weights = holders[~inside], terms[~inside], weights[~inside]
        self.terms = np.split(terms, np.searchsorted(holders, ends))
        order = np.argsort(terms, kind="stable")
        self.holders, self.weights = holders[order], weights[order]
        self._bound(terms[order], len(idf))

    def _bound(self, terms: np.ndarray, size: int) -> None:
        self.sorted = terms
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=size))])

    def keep(self, wanted: np.ndarray) -> None:
        """Leave out the documents that aren't ``wanted``; their scores are 0 from now on."""
        rows = wanted[self.rows]
        self.rows, self.matrix = self.rows[rows], self.matrix[rows]
        left = wanted[self.holders]
        self.holders, self.weights = self.holders[left], self.weights[left]
        self._bound(self.sorted[left], len(self.ends) - 1)

    def scores(self, doc: int) -> np.ndarray:
        """The score of every document of the shard for the terms of ``doc``."""
        terms, asked = self.terms[doc], np.zeros(self.matrix.shape[1])
        runs = [slice(0, 0), *map(slice, self.ends[terms].tolist(), self.ends[terms + 1].tolist())]
        holders, weights = (np.concatenate([x[run] for run in runs]) for x in (self.holders, self.weights))
        asked[self.columns[doc]] = 1
        scores = np.zeros(len(self.terms))
        scores[self.rows] = self.matrix @ asked
        return scores + np.bincount(holders, weights, minlength=len(scores))


def best_to_fill(scores: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """Places of the highest scores in order, the first of equal ones first: as many as it takes to fill ``room``, or all."""
    top, few = np.arange(len(scores)), 32
    while few < len(scores):  # a few candidates mostly do, and needn't be sorted with the rest
        likely = np.flatnonzero(scores >= np.partition(scores, -few)[-few])
        if sizes[likely].sum() >= room:
            top = likely
            break
        few *= 8
    top = top[np.argsort(-scores[top], kind="stable")]
    return top[: 1 + int(np.searchsorted(np.cumsum(sizes[top]), room))]


def pack_shard(docs: list[np.ndarray], idf: np.ndarray, window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of the pieces; every token lies in one piece."""
    index = ShardIndex(docs, idf) if docs else None
    sizes = np.array([len(ids) for ids in docs], np.int64)
    used = np.zeros(len(docs), bool)
    sequence = offset = cut = 0
    seed = start = 0
    indexed = len(docs)
    while True:
        if not cut:
            if used.all():
                return
            seed, start = int(np.argmin(used)), 0
            used[seed] = True
        queue, cut = [seed], 0
        while queue:
            doc = queue.pop()
            length = min(len(docs[doc]) - start, window - offset)
            yield doc, start, length, sequence, offset
            offset += length
            if start + length < len(docs[doc]):
                seed, start, cut = doc, start + length, 1
            else:
                start = 0
            if offset == window:
                sequence, offset = sequence + 1, 0
                break
            if not queue:
                rest = np.flatnonzero(~used)
                if len(rest):
                    if len(rest) < 0.85 * indexed:  # what is packed needs no scores
                        index.keep(~used)
                        indexed = len(rest)
                    best = rest[best_to_fill(index.scores(seed)[rest], sizes[rest], window - offset)]
                    queue = best[::-1].tolist()
                    used[best] = True


def _document_frequencies(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df, distinct = np.zeros(size, np.int64), Distinct()
        for batch in batches:
            for ids in batch.column("ids").to_pylist():
                df[distinct.of(np.frombuffer(ids, "<u2"))] += 1
        terms = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(df[terms])], ["term", "df"])

    return run


def _sample_vectors(idf: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = ContentVectors(idf)
        for batch in batches:
            docs = [np.frombuffer(ids, "<u2") for ids in batch.column("ids").to_pylist()]
            rows = [row.tobytes() for row in vectors.of(docs)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(map(len, docs), pa.int64())], ["vector", "tokens"])

    return run


def _deal(idf: np.ndarray, tree: ShardTree) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds each document's shard; those of a leaf with several shards are spread by ``mark``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = ContentVectors(idf)
        for batch in batches:
            leaves = tree.leaves(vectors.of([np.frombuffer(ids, "<u2") for ids in batch.column("ids").to_pylist()]))
            shards = tree.first[leaves] + batch.column("mark").to_numpy() % tree.parts[leaves]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(shards, pa.int32())], ["doc_id", "ids", "shard"])

    return run


def deal_to_shards(stored: DataFrame, idf: np.ndarray, total: int, count: int) -> DataFrame:
    """``stored`` (doc_id, ids) with one partition for each shard of documents alike."""
    # Hashing the ids too spreads documents that share a doc_id.
    marked = stored.withColumn("mark", F.xxhash64("doc_id", "ids"))
    wanted = max(LEAST_SAMPLE, SHARD_SAMPLE * total / SHARD_TOKENS)
    share = min(1.0, wanted / count)
    sample = marked.where(F.pmod("mark", F.lit(1_000_003)) < share * 1_000_003).select("ids")
    rows = sample.mapInArrow(_sample_vectors(idf), "vector binary, tokens long").toArrow()
    vectors = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.float32).reshape(-1, DIMENSIONS)
    tokens = rows["tokens"].to_numpy()
    order = np.lexsort([*vectors.T[:4], tokens])
    tree = shard_tree(vectors[order], tokens[order] * (total / max(1, tokens.sum())), SHARD_TOKENS)
    kind = stored.schema["doc_id"].dataType.simpleString()
    dealt = marked.mapInArrow(_deal(idf, tree), f"doc_id {kind}, ids binary, shard int")
    return dealt.repartitionById(int((tree.first + tree.parts).max()), "shard").drop("shard")


def _pack(idf: np.ndarray, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        kind = batches[0].column("doc_id").type
        rows = [row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "ids")), strict=True)]
        rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))  # a repeated task makes the same sequences
        docs = [np.frombuffer(ids, "<u2") for _, ids in rows]
        first = TaskContext.get().partitionId() << 32
        out = [
            (rows[doc][0], start, length, zlib.crc32(docs[doc][start : start + length].astype("<u4").tobytes()), len(docs[doc]), first + sequence, offset)
            for doc, start, length, sequence, offset in pack_shard(docs, idf, window)
        ]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        columns = list(zip(*out, strict=True)) if out else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(x, kind if i == 0 else pa.int64()) for i, x in enumerate(columns)], names)

    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, end_id: int = 1) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) in windows of ``window`` tokens, one row per piece.

    ``tokenizer`` is the path of a tokenizer file (default: ``word_bpe_49k.json`` in the
    folder TOKENIZER_DIR names).  A document is its text's ids and ``end_id``; a null text
    counts as empty and gives the ``end_id`` alone.  Repeated rows are packed as documents
    of their own.  An empty table gives no rows.

    ``start`` and ``length`` locate the piece in its document of ``doc_tokens`` ids,
    ``sequence_id`` and ``offset`` in the windows; ``ids_crc32`` is the CRC-32 of its ids as
    little-endian 32-bit numbers.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    store = run_dir(spark, "token_ids")
    token_ids(docs, tokenizer, end_id).write.parquet(store)
    stored = spark.read.parquet(store)
    total, count = stored.agg(F.coalesce(F.sum(F.length("ids") / 2), F.lit(0)), F.count("*")).first()
    df = np.zeros(2**16)
    for row in stored.mapInArrow(_document_frequencies(2**16), "term long, df long").groupBy("term").sum("df").collect():
        df[row[0]] = row[1]
    idf = np.log1p((count - df + 0.5) / (df + 0.5))
    kind = docs.schema["doc_id"].dataType
    # What fits in one shard needs no dealing.
    sharded = stored.repartition(1) if total < 1.5 * SHARD_TOKENS else deal_to_shards(stored, idf, int(total), count)
    return sharded.mapInArrow(_pack(idf, window), PIECES.format(id=kind.simpleString()))
