"""Mined negatives against a search of all pairs, on vectors made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from viewpulse.llm import hard_negatives as hn

ROWS = "id long, label int, vector array<double>, score string"


def search(rows, is_anchor, positives=5, negatives=3):
    """Every anchor's negatives by looking at all rows, in whole numbers of any size."""
    found = []
    for anchor, label, vector in (r for r in rows if is_anchor(r[0])):
        scored = sorted((-sum(int(x) * int(y) for x, y in zip(vector, other)), i, kind) for i, kind, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score][:negatives]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(found)


def mined(spark, rows):
    df = spark.createDataFrame([(*row, "x") for row in rows], ROWS).repartition(3)
    return sorted(map(tuple, hn.hard_negatives(df, F.col("id") % 4 == 0).collect()))


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(3)
    return [(i, rng.randrange(3), [float(rng.randint(-3, 9)) for _ in range(4)]) for i in range(150)]


def test_equals_search_of_all_pairs(spark, vectors):
    """Small whole components give many ties."""
    got = mined(spark, vectors)
    assert got and got == search(vectors, lambda i: i % 4 == 0)


def test_tiles_do_not_change_the_result(spark, vectors, monkeypatch):
    monkeypatch.setattr(hn, "TILE_ROWS", 40)
    monkeypatch.setattr(hn, "TILE_ANCHORS", 10)
    assert mined(spark, vectors) == search(vectors, lambda i: i % 4 == 0)


def test_odd_rows_take_no_part(spark, vectors):
    odd = [(1000, None, [1.0] * 4), (1004, 1, None), (1008, 1, [1.0, None, 1.0, 1.0]), (1012, 1, [float("nan")] * 4),
           (1016, 2, [float("inf")] * 4), (None, 1, [9.0] * 4)]
    assert mined(spark, vectors + odd + vectors[:20]) == search(vectors, lambda i: i % 4 == 0)


def test_large_products_are_exact(spark):
    rows = [(i, i % 2, [float(2**30 + i), float(2**29 * (i % 5))]) for i in range(12)]
    assert mined(spark, rows) == search(rows, lambda i: i % 4 == 0) != []


def test_empty_tables_and_vectors(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, 1, []), (4, 1, []), (5, 2, [])]) == search([(0, 1, []), (4, 1, []), (5, 2, [])], lambda i: i % 4 == 0)
