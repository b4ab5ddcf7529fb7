"""Groups of equal texts against plain grouping; filters against the sets they stand for.  All texts are made up."""

import hashlib
import random

import numpy as np
import pytest

from viewpulse.llm.exact_copies import add_snapshot, copies_in, exact_copies
from viewpulse.llm.fuse_filters import build_filter

DOCS = "doc_id long, text string, digest string, home int, salt int"


def table(spark, docs):
    return spark.createDataFrame([(*d, "x", 1, 2) for d in docs], DOCS).repartition(3)


def group_plainly(docs):
    groups = {}
    for i, text in docs:
        groups.setdefault(text or "", []).append(i)
    keep = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    return [(i, keep[t or ""], len(groups[t or ""]), i == keep[t or ""], hashlib.sha256((t or "").encode()).hexdigest()) for i, t in docs]


def by_text(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(2)
    texts = [f"text {i}" for i in range(60)] + ["Text 1", "text 1 ", "é", "é", "long " * 100_000]
    docs = [(i, rng.choice(texts)) for i in range(300)] + [(300 + i, "hot") for i in range(150)]
    return docs + [(900, None), (901, ""), (None, "text 1"), (None, "no id"), (5, "again"), (5, "again")]


@pytest.mark.parametrize("batches", [1, 2, 4])
def test_equals_plain_grouping(spark, docs, batches):
    assert by_text(exact_copies(table(spark, docs), batches).collect()) == by_text(group_plainly(docs))


def test_a_later_batch_joins_earlier_snapshots(spark, docs, tmp_path):
    first, second = f"{tmp_path}/1", f"{tmp_path}/2"
    add_snapshot(table(spark, docs[:200]), first)
    add_snapshot(table(spark, docs[200:]), second, [first])
    assert by_text(copies_in(table(spark, docs), [first, second]).collect()) == by_text(group_plainly(docs))
    homes = {r.digest: r.home for r in spark.read.parquet(f"{second}/sightings").collect()}
    seen = {hashlib.sha256((t or "").encode()).digest() for _, t in docs[:200]}
    assert {bytes(digest) for digest, home in homes.items() if home == 0} == seen & {bytes(d) for d in homes}


def test_empty_table(spark):
    assert exact_copies(table(spark, [])).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 7, 100, 30_000])
def test_filters_hold_all_their_keys_and_few_others(n):
    rng = np.random.default_rng(n)
    keys, others = (rng.integers(0, 2**63, size, dtype=np.uint64) for size in (n, 50_000))
    made = build_filter(np.concatenate([keys, keys]))
    assert made.holds(keys).all() and made.holds(others).mean() < 2 / 256
