"""The source audit against plain counting, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from viewpulse.llm import source_divergence as sd

DOCS = "text string, lang string, source string, n int, term string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def count_plainly(docs, min_docs, top):
    frequency, groups = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(terms)
        frequency[lang or ""].update(set(terms))
    rows = []
    for lang, in_docs in frequency.items():
        kept = [t for t in in_docs if in_docs[t] >= min_docs]
        sources = [s for spoken, s in groups if spoken == lang]

        def shares(counts):
            size = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (size + 2 * len(kept)) for t in kept}

        whole = shares(sum((groups[lang, s] for s in sources), Counter()))
        own = {s: shares(groups[lang, s]) for s in sources}
        for source in sources:
            p = own[source]
            pairs = [(sum((p[t] - own[o][t]) ** 2 // (p[t] + own[o][t]) for t in kept), o) for o in sources if o != source]
            terms = [((p[t] - whole[t]) ** 2 // (p[t] + whole[t]), t) for t in kept if groups[lang, source][t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[: None if part == "pair" else top]
                rows += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(rows)


def audit(spark, docs, min_docs=3, top=4):
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], DOCS).repartition(3)
    return sorted(map(tuple, sd.source_divergence(df, min_docs, top).collect()))


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(8)
    terms = [f"{a}{b}" for a in "abcdeÉß語" for b in "XyZé"]
    docs = [(" ".join(rng.choices(terms, k=rng.randint(0, 30))), rng.choice(["en", "de"]), f"s{rng.randrange(6)}") for _ in range(90)]
    return docs + [(None, "en", "s1"), ("", None, None), ("only-here 12", "xx", "s1"), ("?!", "xx", "s2"), ("aX, " * 40, None, "é"), *docs[:5]]


def test_equals_plain_counting(spark, docs):
    assert audit(spark, docs) == count_plainly(docs, 3, 4)


def test_tiles_slices_and_flushes_do_not_change_the_result(spark, docs, monkeypatch):
    monkeypatch.setattr(sd, "TILE_TERMS", 5)
    monkeypatch.setattr(sd, "TILE_SOURCES", 2)
    assert audit(spark, docs) == count_plainly(docs, 3, 4)
    counted = b" ".join(t for slice_ in sd._terms(b"One two,three " * 200_000) for t in slice_)
    assert counted == b" ".join([b"one", b"two", b"three"] * 200_000)


def test_empty_table(spark):
    assert audit(spark, []) == []
