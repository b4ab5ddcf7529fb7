"""Hard negatives for training embeddings: rows of another label that score close below an anchor's positives.

Scored pairs form keys (anchor, falling score, id).  Spark moves them to their anchor and sorts
them inside partitions; a streaming pass then opens a window at each positive and emits the
negatives that fall into it, holding no more than an anchor's open windows.

Scores come from tiles, a group of anchors against a group of rows.  Tiles are compared twice:
first for the positives, then for the negatives in the windows these open.  Each tile passes on
only the pairs that can still be among the first of their anchor or window, so an anchor's pairs
are never shuffled or gathered whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.session import cut_lineage

#: Anchors and rows of one tile, on average.
TILE_ANCHORS = 4_096
TILE_ROWS = 16_384
#: Scores that a task holds at once.
CHUNK_SCORES = 4_000_000

PAIR = "anchor long, score long, id long"


def usable_rows(rows: DataFrame) -> DataFrame:
    """``rows`` (id, label, vector) that have a label and a vector of finite numbers, one for each id.

    Of rows with the same id, the least by label and vector counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
    known = known.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    return known.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_numpy()).astype(np.float64).reshape(len(vectors), width)
    return np.stack([np.pad(np.asarray(v, np.float64), (0, width - len(v))) for v in vectors])


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products; those beyond 64 bits become the nearest 64-bit number."""
    largest = [float(np.abs(m).max(initial=0)) for m in (left, right)]
    if largest[0] * largest[1] * max(1, left.shape[1]) < 2**53:
        return (left @ right.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (left, right)]
    return np.clip(whole[0] @ whole[1].T, 1 - 2**63, 2**63 - 1).astype(np.int64)


def _compare_tiles(rows: DataFrame, anchors: DataFrame, bands: tuple[int, int], pick: Callable) -> DataFrame:
    """Pairs that ``pick`` chooses from the scores of each anchor with the rows of each tile."""

    def compare(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        picked = {"anchor": [np.empty(0, np.int64)], "score": [np.empty(0, np.int64)], "id": [np.empty(0, np.int64)]}
        if len(anchors) and len(rows):
            rows = rows.sort_values("id", ignore_index=True)
            width = int(max(anchors["vector"].map(len).max(), rows["vector"].map(len).max()))
            right, ids, labels = _matrix(rows["vector"], width), rows["id"].to_numpy(), rows["label"].to_numpy()
            step = max(1, CHUNK_SCORES // len(rows))
            for at in range(0, len(anchors), step):
                part = anchors.iloc[at : at + step]
                for anchor, scores in zip(part.itertuples(), _products(_matrix(part["vector"], width), right)):
                    chosen = pick(anchor, scores, ids, labels)
                    picked["anchor"].append(np.full(len(chosen), anchor.id))
                    picked["score"].append(scores[chosen])
                    picked["id"].append(ids[chosen])
        return pd.DataFrame({name: np.concatenate(parts) for name, parts in picked.items()})

    def dealt(df: DataFrame, own: str, own_bands: int, other: str, other_bands: int) -> DataFrame:
        band = F.pmod(F.xxhash64("id"), F.lit(own_bands)).cast("int")
        dealt = df.select("*", band.alias(own), F.explode(F.sequence(F.lit(0), F.lit(other_bands - 1))).alias(other))
        return dealt.toDF(*dealt.columns)  # new column identities: both sides come from the same table

    left = dealt(anchors, "anchor_band", bands[0], "row_band", bands[1])
    right = dealt(rows, "row_band", bands[1], "anchor_band", bands[0])
    keys = ["anchor_band", "row_band"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, PAIR)


def _first(scores: np.ndarray, among: np.ndarray, limit: int) -> np.ndarray:
    """The first ``limit`` places of ``among`` by falling score, then place."""
    if len(among) > 4 * limit:
        least = np.partition(scores[among], len(among) - limit)[len(among) - limit]
        among = among[scores[among] >= least]
    return among[np.argsort(-scores[among], kind="stable")[:limit]]


def _positives(limit: int) -> Callable:
    def pick(anchor, scores, ids, labels):
        return _first(scores, np.flatnonzero((labels == anchor.label) & (ids != anchor.id)), limit)

    return pick


def _bounds(positive: int, low: int, high: int) -> tuple[int, int]:
    """Least and greatest score of a negative from ``low`` to ``high`` percent of ``positive``."""
    return -(-low * positive // 100), high * positive // 100


def _negatives(limit: int, low: int, high: int) -> Callable:
    def pick(anchor, scores, ids, labels):
        windows = [_bounds(int(p), low, high) for p in set(anchor.positives)]
        other = np.flatnonzero((labels != anchor.label) & (scores >= min(w[0] for w in windows)) & (scores <= max(w[1] for w in windows)))
        near = scores[other]
        chosen = [_first(scores, other[(near >= least) & (near <= most)], limit) for least, most in windows]
        return np.unique(np.concatenate(chosen))

    return pick


def _open_windows(limit: int, low: int, high: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Stream sorted pairs: a positive opens a window, a negative goes to the open windows it fits."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, windows = None, []
        for batch in batches:
            found = []
            for anchor, score, negative, item in zip(*(batch[c].tolist() for c in ("anchor", "score", "negative", "id"))):
                if anchor != current:
                    current, windows = anchor, []
                if not negative:
                    windows.append([item, score, *_bounds(score, low, high), 0])
                    continue
                for window in windows:
                    positive, positive_score, least, most, taken = window
                    if taken < limit and least <= score <= most:
                        window[4] += 1
                        found.append((anchor, positive, window[4], item, positive_score, score))
            yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return run


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """Negatives of every anchor's positives in ``rows`` (id, label, vector of whole numbers).

    A row's score is its inner product with the anchor; higher scores come first, ties by
    smaller id.  ``is_anchor`` chooses anchors by id and label.  An anchor's positives are its
    first other rows of the same label.  For each, the first rows of other labels follow whose
    score is from ``low`` to ``high`` percent of the positive's: (anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score).

    Rows without id or label, or with a missing, null or non-finite vector take no part; of
    rows with the same id, the least by label and vector counts.  A shorter vector counts as
    if zeros followed.  Anchors without positives or without fitting negatives give no rows,
    and neither does a positive with a negative score.  Other columns are ignored.
    """
    sizes = rows.agg(F.count("*"), F.count(F.when(is_anchor, 1))).first()
    rows = usable_rows(rows)
    anchors = rows.where(is_anchor)
    bands = -(-sizes[1] // TILE_ANCHORS) or 1, -(-sizes[0] // TILE_ROWS) or 1

    first = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    best = _compare_tiles(rows, anchors, bands, _positives(positives))
    best = cut_lineage(best.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives).drop("place"))

    opened = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("positives"))
    others = _compare_tiles(rows, anchors.join(opened, "id"), bands, _negatives(negatives, low, high))

    pairs = best.withColumn("negative", F.lit(False)).union(others.withColumn("negative", F.lit(True)))
    pairs = pairs.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id")
    return pairs.mapInPandas(
        _open_windows(negatives, low, high),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
    )
