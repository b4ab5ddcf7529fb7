"""The training-data operators on small rows, against brute force, exact round trips and known answers.

Texts, credentials and pages here are made up for the tests.
"""

import itertools
import math
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from viewpulse.llm import (
    components,
    decontamination,
    fingerprints,
    html_text,
    language_models,
    licenses,
    near_duplicates,
    packing,
    quality,
    queries,
    secrets,
    token_counts,
    tokens,
)

DOCS = "doc_id long, text string, node string, bucket int"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blanks, a very long text, repeated rows and ids, and columns whose names the operators use themselves."""
    long = " ".join(words(1, 30_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, long), (5, "same text here"), (5, "same text here"), (5, "another text"), (None, "no id"), (None, None), (7, "?!"), (8, "é")]
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def jaccard(a: str, b: str, n: int = 5) -> float:
    sets = [{tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} for w in (a.split(), b.split())]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


@pytest.fixture(scope="module")
def copies():
    rng, texts = random.Random(5), []
    for seed in range(12):
        base = words(seed, 120)
        for _ in range(rng.randint(1, 7)):
            text = list(base)
            for at in rng.sample(range(120), rng.randint(0, 3)):
                text[at] = "changed" + str(at)
            texts.append(" ".join(text))
    return texts + texts[:9]


def brute_force_links(texts):
    n = len(texts)
    near = {(i, j) for i, j in itertools.permutations(range(n), 2) if texts[i] == texts[j] or jaccard(texts[i], texts[j]) >= 0.8}
    root = list(range(n))
    for _ in range(n):
        for i, j in near:
            root[i] = root[j] = min(root[i], root[j])
    return [(i, root[i], sum(a == i for a, _ in near)) for i in range(n)]


def test_near_duplicates_equal_brute_force(spark, copies, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    expected = brute_force_links(copies)
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs).collect())) == expected
    monkeypatch.setattr(near_duplicates, "PART_NGRAMS", 300)  # buckets are then compared in parts
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs).collect())) == expected
    kept = [row.doc_id for row in near_duplicates.drop_near_duplicates(docs).collect()]
    assert sorted(kept) == sorted({root for _, root, _ in expected})


def test_near_duplicates_of_odd_rows(spark, odd, empty):
    rows = near_duplicates.near_duplicates(odd).collect()
    assert len(rows) == odd.count()
    assert {(r.class_id, r.n_links) for r in rows if r.doc_id in (1, 2)} == {(1, 2)}  # with the null text without an id
    assert sorted(r.n_links for r in rows if r.doc_id == 5) == [0, 1, 1]
    assert near_duplicates.drop_near_duplicates(odd).count() == 8
    assert near_duplicates.drop_near_duplicates(odd).columns == odd.columns
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_band_plan_reaches_recall():
    bands, rows = near_duplicates.band_plan(0.8, 0.999, 100)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 100


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)]
    found = dict(map(tuple, components.components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


def edited(texts):
    for i, text in enumerate(texts):
        after = texts[(i + 1) % len(texts)]
        cut = len(text) // 4
        yield text[: len(text) - cut] + after[:cut]


def test_fingerprints(spark):
    texts = [" ".join(words(i, n)) for i, n in enumerate([300, 40, 1, 200, 90, 0, 500])]
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    rows = sorted(fingerprints.fingerprint_edits(docs).collect())
    again = spark.createDataFrame(list(enumerate(edited(texts))), "doc_id long, text string")
    prints = [r.fingerprint for r in sorted(fingerprints.fingerprint_edits(again).collect())]
    assert [r.edited_fingerprint for r in rows] == prints
    assert [r.edited_sha256 for r in rows] == [r[0] for r in again.orderBy("doc_id").select(F.sha2("text", 256)).collect()]
    for row, text, other in zip(rows, texts, edited(texts), strict=True):
        if len(text) > 500:
            own, new = ({tuple(re.findall(r"\S{1,4}", t)[i : i + 3]) for i in range(len(re.findall(r"\S{1,4}", t)) - 2)} for t in (text, other))
            assert abs(row.near_edited - len(own & new) / len(own | new)) < 0.15
            assert row.near_next < 0.1


def test_anchors_do_not_depend_on_place(spark):
    passage, before = " ".join(words(3, 60)), " ".join(words(4, 17))
    docs = spark.createDataFrame([(passage,), (f"{before} {passage}",)], "text string")
    first, second = ([x for x in r.a if x is not None] for r in fingerprints.with_anchors(docs, "text", "a").collect())
    assert second[-len(first) + 2 :] == first[2:] and len(first) > 40


def test_fingerprints_of_shifted_text_without_blanks(spark):
    text = "".join(random.Random(6).choices([chr(0x4E00 + i) for i in range(2000)], k=600))
    docs = spark.createDataFrame([(text, "x" + text), (text, text[:300] + "x" + text[300:])], "a string, b string")
    prints = fingerprints.with_sketch(fingerprints.with_sketch(docs, "a", "s"), "b", "t")
    assert min(r[0] for r in prints.select(fingerprints.likeness("s", "t")).collect()) > 0.9


def test_fingerprints_of_odd_rows(odd, empty):
    rows = fingerprints.fingerprint_edits(odd).collect()
    assert len(rows) == odd.count() and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    assert {r.fingerprint for r in rows if r.doc_id in (1, 2, 3)} == {""}
    assert fingerprints.fingerprint_edits(empty).count() == 0


def test_language_models_prefer_target(spark, odd, empty):
    near, far = ([" ".join(words(first + i, 4)) for i in range(20)] for first in (0, 100))
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, " ".join(rng.choices(near if i % 4 == 0 else far, k=15))) for i in range(240)], "doc_id long, text string")
    target = docs.where("doc_id % 8 = 0")
    rows = language_models.score_likeness(docs, target).collect()
    assert len(rows) == 240
    # Both models know the target's phrases, so those texts score near 0; only the background knows the others.
    scores = [[r.score for r in rows if (r.doc_id % 4 == 0) == near] for near in (True, False)]
    assert min(scores[0]) > -1 and max(scores[1]) < -5
    rows = language_models.score_likeness(odd, odd.where("doc_id = 5")).collect()
    assert len(rows) == odd.count() and all(np.isfinite(r.score) for r in rows)
    assert {r.score for r in rows if r.n_words == 0} == {0.0}
    assert language_models.score_likeness(empty, empty).count() == 0


def plain_losses(texts, target):
    """(target_loss, background_loss) of each text, by counters over all other texts."""
    found, vocabulary = [], len({w for t in texts for w in t.split()})
    for i, text in enumerate(texts):
        found.append([])
        sizes = [sum(len(t.split()) for j, t in enumerate(texts) if j in chosen) for chosen in (target, range(len(texts)))]
        for chosen, size, scale in ((target, sizes[0], 1), (range(len(texts)), sizes[1], sizes[0] / sizes[1])):
            others = [t.split() for j, t in enumerate(texts) if j in chosen and j != i]
            one, two = Counter(w for t in others for w in t), Counter(p for t in others for p in itertools.pairwise(t))
            total = size - (len(text.split()) if i in chosen else 0)
            own = text.split()
            alone = {w: (one[w] * scale + 0.1) / (total * scale + 0.1 * vocabulary) for w in own}
            logs = [math.log(alone[own[0]])] + [
                math.log(0.3 * alone[b] + 0.7 * (two[a, b] * scale + alone[b]) / (one[a] * scale + 1)) for a, b in itertools.pairwise(own)
            ]
            found[-1].append(-sum(logs) / len(own))
    return found


def test_language_models_equal_plain_counts(spark, monkeypatch):
    rng, known = random.Random(8), words(8, 30)
    texts = [" ".join(rng.choices(known, k=rng.randint(1, 40))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(language_models, "BLOCK_CHARS", 1000)  # several blocks and ranges
    rows = sorted(language_models.score_likeness(docs, docs.where("doc_id < 20"), sampled_words=1).collect())
    assert np.allclose([(r.target_loss, r.background_loss) for r in rows], plain_losses(texts, range(20)))


def splits(word):
    return [[word[:i], *rest] for i in range(1, len(word) + 1) for rest in (splits(word[i:]) if i < len(word) else [[]])]


def test_token_counts_equal_brute_force(spark, odd, empty):
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "▁a": -2.2, "ba": -3.9, "▁ab": -4.9, "bab": -5.0}
    texts = ["".join(x) for n in range(1, 7) for x in itertools.product("ab", repeat=n)]
    counter = token_counts.PieceCounter(scores)
    counter.learn(texts)
    for text in texts:
        known = [s for s in splits("▁" + text) if all(p in scores for p in s)]
        best = max((round(sum(map(scores.get, s)), 9), -len(s)) for s in known)
        assert counter.known[text] == -best[1]
    counter.learn(["é"])
    assert counter.known["é"] == 3
    rows = token_counts.count_tokens(odd).collect()
    assert len(rows) == odd.count() and all(r.n_tokens >= r.n_words for r in rows)
    assert token_counts.count_tokens(empty).count() == 0


def plain_phrases(text):
    found = re.findall(licenses.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.split())
    return len(found), len(places), places[0][0] if places else None, places[-1][0] if places else None, ",".join(sorted({x for _, x in places}))


def test_licenses(spark, odd, empty):
    texts = [
        "Released under the MIT License.", "x under\nthe  MIT license under the mit license", "Apache License, Version 2.0", "apache license version 20",
        "CC-BY-NC and cc by nc", "cc byé nc", "(C) All Rights Reserved", "Licensed under the GNU General Public License, version 3!", "permission", "underthe mit license", None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(licenses.scan_licenses(docs).collect())
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows] == [plain_phrases(t) for t in texts]
    assert [r.labels for r in rows] == ["mit", "mit", "apache-2", "", "cc-by-nc", "", "all-rights-reserved", "gpl-3", "", "mit", ""]
    assert len(licenses.scan_licenses(odd).collect()) == odd.count()
    assert licenses.scan_licenses(empty).count() == 0


def test_plain_mentions_of_licenses(spark):
    texts = {
        "MIT License": "mit", "Licensed under the Mozilla Public License 2.0": "mpl-2", "Creative Commons Attribution 4.0 International": "cc-by",
        "Text: CC BY-SA 3.0": "cc-by-sa", "the GNU Lesser General Public License v3": "lgpl", "GPLv2, BSD 3-Clause": "bsd,gpl-2", "Apache License 2.0": "apache-2",
        "permit licenses, attribution and rights": "", "Mozilla and the public": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(licenses.scan_licenses(docs).collect())
    assert [r.labels for r in rows] == list(texts.values()) and {r.base_labels for r in rows} == {""}
    notices = spark.createDataFrame([(i, text) for i, (_, text, _) in enumerate(licenses.ALL_NOTICES)], "doc_id long, text string")
    found = sorted(licenses.scan_licenses(notices).collect())
    assert all(label in r.labels.split(",") for r, (label, _, _) in zip(found, licenses.ALL_NOTICES, strict=True))


def test_quality_rules_are_expressions(spark, odd, empty):
    texts = [" ".join(words(i, 50)) if i % 2 else " ".join(w + "***" for w in words(i, 50)) for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = quality.fit(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")).where("doc_id < 40"))
    assert model.rules
    assert all((r.score >= 0.3) == (r.doc_id % 2 == 1) for r in quality.score_quality(docs, model).collect())
    assert len(quality.score_quality(odd, model).collect()) == odd.count()
    assert quality.keep_quality(odd, model).columns == odd.columns
    assert quality.score_quality(odd, quality.fit(odd, odd.selectExpr("doc_id", "null as quality"))).agg(F.max("score")).first()[0] == 0.5
    assert quality.score_quality(empty, model).count() == 0


def test_secrets(spark, odd, empty, tmp_path):
    key = "AKIA" + "A1" * 8
    texts = [f"my Password = 'abc123+/' and {key}", "token: abc", "secret=token: abcdef", "0123456789abcdef01234567 AKIASHORT", "éé API-KEY api_KEY:=x apikey:  zzzzzz", "ghp_" + "a1" * 18, None]
    expected = [
        [("assign", 3, 23), ("access", 29, 49)], [], [], [("hex", 0, 24)], [("assign", 22, 37)], [("code_host", 0, 40), ("hex", 4, 40)], [],
    ]
    assert [secrets.find_secrets(t or "") for t in texts] == expected
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(99, texts[0])], "doc_id long, text string")
    ledger = str(tmp_path / "ledger")
    rows = sorted(secrets.scan_secrets(docs, ledger).collect())
    assert [[tuple(x) for x in r.findings] for r in rows] == [*expected, expected[0]]
    files = spark.read.parquet(ledger).count()
    assert len(secrets.scan_secrets(docs, ledger).collect()) == 8 and spark.read.parquet(ledger).count() == files
    redacted = {r.doc_id: r.text for r in secrets.redact_secrets(docs, ledger).collect()}
    assert redacted[0] == redacted[99] == "my <assign>' and <access>" and redacted[5] == "<code_host>" and redacted[6] is None
    assert secrets.redact_secrets(odd).columns == odd.columns and secrets.redact_secrets(odd).count() == odd.count()
    assert secrets.scan_secrets(empty).count() == 0


def test_secret_scans_hold_one_text_at_a_time():
    texts = ["\u4e2d" * 50_000 + f" token=abcdef{i}" for i in range(40)]  # made up for the test
    batch = pa.RecordBatch.from_arrays([pa.array([b"x"] * len(texts)), pa.array(texts)], ["blob", "text"])
    tracemalloc.start()
    try:
        found = [x for out in secrets._scan(iter([batch])) for x in out.column("findings").to_pylist()]
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [len(x) for x in found] == [1] * len(texts)
    assert most < 10 * 2 * 50_000  # a character takes two bytes


def test_whole_private_keys_are_found():
    # Made up for the test: no real keys.
    begin, end, body = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", ["MIIEabc+/123", "n0tAkey=="]
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]
    for lines in ([begin, *body], [begin, *headers, *body]):
        for line_break in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n"):
            for key in (line_break.join([*lines, end]), line_break.join(lines)):
                assert secrets.find_secrets(f'{{"key": "{key}"}}') == [("private_key", 9, 9 + len(key))]
    quoted = f'"{begin}\\n" +\n  "{body[0]}\\n" +\n  "{end}"'
    assert secrets.find_secrets(quoted) == [("private_key", 1, len(quoted) - 1)]
    cut = f"{begin}\n{body[0]}\n... some prose. "
    found = secrets.find_secrets(f"{cut}{begin}\n{body[1]}\n{end}")
    assert [start for _, start, _ in found] == [0, len(cut)] and found[0][2] < len(cut) - 10


def test_benchmark_leaks(spark, odd, empty):
    item = "A train leaves the old station with 40 passengers and carries them 12 km to Paris before 40 of them leave the last coach"
    other = item.replace("40", "75").replace("12", "9").replace("Paris", "Oslo")
    uneven = other.replace("75 of", "80 of")
    filler = " ".join(words(9, 50))
    docs = spark.createDataFrame(
        [(1, f"{filler} {item} {filler}"), (2, f"{filler}. {other}"), (3, uneven), (4, filler), (5, "A train leaves the old station with 40 passengers"), (6, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15")],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(7, item), (8, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"), (9, None)], "item_id long, text string")
    rows = {(r.doc_id, r.item_id): r.changed_values for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert rows == {(1, 7): 0, (2, 7): 3}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert decontamination.drop_leaks(odd, benchmark).columns == odd.columns
    assert decontamination.drop_leaks(odd, benchmark).count() == odd.count()
    assert decontamination.benchmark_leaks(empty, benchmark).count() == 0 and decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_benchmark_leaks_with_words_inserted_or_left_out(spark):
    item = "the old train leaves our small station with forty people for Paris and then carries them along the river before noon"
    texts = [
        item.replace("for Paris", "bound for Paris"), item.replace("forty ", ""), item.replace("Paris", "New York"), item.replace("for Paris and", "and"),
        "Then " + item.replace("people", "people and their two very old dogs"), " ".join(item.split()[:9]),
    ]
    docs = spark.createDataFrame([(i, f"so {t} it is") for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4] and rows[2].changed_values == 1 and rows[0].start == 1
    assert [r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()] == [5]


def test_benchmark_leaks_with_other_names_at_sentence_starts(spark):
    item = "Tom has 5 apples. Anna gives him 3 more. Tom eats 2 of them. How many apples does Tom have now?"
    other = item.replace("Tom", "Ravi").replace("Anna", "Mei")
    texts = [other, item, item.replace("How", "So how"), other.replace("Ravi eats", "Ken eats")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "Tell how it is")], "item_id long, text string")
    rows = {r.doc_id: (r.matched_words, r.changed_values) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert rows == {0: (21, 2), 1: (21, 0), 2: (14, 0)}  # the 7 words after "So" are less than a window


def page(body: str) -> str:
    return f"<!doctype html><html><head><title>T</title><style>p {{}}</style></head><body>{body}<footer>&copy; us</footer></body></html>"


def test_page_texts(spark):
    nav = "<nav><ul><li><a href='/a'>Menu entry that is long enough to matter</a></li></ul></nav>"
    article = "<article><h1>Tom &amp; co</h1><p>One <b>bold</b>\n word.<p>Two<br>lines</p><!-- <p>no</p> --><script>x='<p>'</script></article>"
    comments = "<div class='comments'><p>First! This comment is much longer than the article itself, as comments often are.</p></div>"
    plain = "<div id=menu1>Menu</div><div class='story-12'><p>{}</p><p>End &lt;here&gt;.</p></div><div class='side-box'>Box</div>"
    rows = [
        (1, "https://a.example/1", page(nav + article + comments)), (2, "https://b.example/1", page(plain.format("Long text " * 20))),
        (3, "https://B.example/2", page(plain.format("More of it " * 20))), (4, None, None), (5, "nonsense", "just text"), (6, "https://b.example/3", page(plain.format("x"))),
        (6, "https://b.example/3", page(plain.format("x"))),
    ]
    pages = spark.createDataFrame([(*r, "h") for r in rows], "page_id long, url string, html string, host string")
    texts = sorted((r.page_id, r.text) for r in html_text.extract_text(pages).collect())
    assert texts == [
        (1, "Tom & co\nOne bold word.\nTwo lines"), (2, "Long text " * 19 + "Long text\nEnd <here>."), (3, "More of it " * 19 + "More of it\nEnd <here>."),
        (4, ""), (5, "just text"), (6, "x\nEnd <here>."), (6, "x\nEnd <here>."),
    ]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_page_texts_keep_all_parts():
    long, short = "Long text of the first part. " * 20, "The second part is shorter. " * 3
    items = "".join(f"<li>Entry {i} of a long list</li>" for i in range(40))
    menu = "<div class='links'><ul><li><a href='/a'>Another page of this site</a></li></ul></div><div class='box'>Box</div>"
    for body in (
        f"<div class='post'><h1>Headline</h1><div class='text'><p>{long}</p></div></div>",
        f"<h1>Headline</h1><div class='one'><p>{long}</p></div><div class='two'><h2>More</h2><p>{short}</p></div>",
        f"<div class='post'><div class='top'><h1>Headline</h1></div><p>{short}</p><ul>{items}</ul><p>The end.</p></div>",
    ):
        found = html_text.blocks(page(menu + body))
        expected = [x for x in (" ".join(x.split()) for x in re.split(r"<[^>]*>", body)) if x]
        assert html_text.text_at(found, html_text.best_path(found)[0]).split("\n") == expected


def test_page_texts_within_containers_named_like_others():
    text, form = f"<h1>Headline</h1><p>{'Text of the page. ' * 20}</p>", "<form><p>Your name</p></form>"
    comments = f"<div class='comments'><p>{'A comment. ' * 50}</p></div>"
    expected = "Headline\n" + ("Text of the page. " * 20).strip()
    for html in (
        f"<body class='has-sidebar'>{text}{form}</body>", f"<body class='right-sidebar'><div>{text}</div>{comments}</body>",
        f"<body><form id='page'>{text}{comments}</form></body>", f"<body><div class='widget'>{text}</div>{form}</body>",
        f"<body><main class='share'>{text}</main>{comments}</body>", f"<body><form><article class='comments-open'>{text}</article></form></body>",
    ):
        found = html_text.blocks(html)
        assert html_text.text_at(found, html_text.best_path(found)[0]) == expected


def check_packing(rows, docs, window=2048):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = sorted(tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for _, text in docs)
    pieces = sorted((r.doc_tokens, r.start, r.length, r.ids_crc32) for r in rows)
    assert sum(r.length for r in rows) == sum(map(len, ids)) and sum(r.start == 0 for r in rows) == len(docs)
    crcs = {zlib.crc32(np.array(x[s : s + n], "<u4").tobytes()) for x in ids for t, s, n, _ in pieces if t == len(x)}
    assert {p[3] for p in pieces} <= crcs
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values(), default=0) <= window and sum(x < window for x in ends.values()) <= 1


def test_packing_keeps_every_token(spark, odd, empty):
    texts = [(i, " ".join(words(i % 20, 30 + 40 * (i % 9)))) for i in range(60)] + [(60, "it's <|endoftext|> a\x1cb c É")]
    check_packing(packing.pack_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect(), texts)
    check_packing(packing.pack_documents(odd).collect(), [(r.doc_id, r.text) for r in odd.collect()])
    assert packing.pack_documents(empty).count() == 0


def test_packing_puts_neighbours_together():
    docs = [np.arange(100 * (i % 2), 100 * (i % 2) + 50, dtype=np.uint16) for i in range(8)]
    pieces = list(packing.pack_shard(docs, np.ones(2**16), window=200))
    assert [{doc % 2 for doc, _, _, sequence, _ in pieces if sequence == s} for s in (0, 1)] == [{0}, {1}]


def test_packing_ranks_the_rest_as_before_when_packed_documents_leave_the_index():
    rng = np.random.default_rng(3)
    docs = [rng.integers(0, 300, 80).astype("<u2") for _ in range(40)]
    index, wanted = packing.ShardIndex(docs, rng.random(2**16)), np.arange(40) % 3 == 0
    before = index.scores(5)
    index.keep(wanted)
    assert (index.scores(5) == np.where(wanted, before, 0)).all()


def test_packing_scores_equal_brute_force():
    """Terms of many documents and of few; equal documents have equal scores."""
    rng = np.random.default_rng(5)
    docs = [np.concatenate([rng.integers(0, 9, 30), rng.integers(9, 900, 30)]).astype("<u2") for _ in range(60)]
    docs, idf = docs + docs[:7], rng.random(2**16)
    scores = packing.ShardIndex(docs, idf).scores(3)
    expected = [sum(idf[t] * 2.2 * n / (n + 1.2) for t in set(docs[3].tolist()) if (n := (doc == t).sum())) for doc in docs]
    assert np.allclose(scores, expected) and (scores[:7] == scores[60:]).all()


@pytest.mark.parametrize("room", [1, 300, 5000, 10**6])
def test_best_documents_fill_the_room(room):
    rng = np.random.default_rng(6)
    scores, sizes = rng.integers(0, 50, 700).astype(float), rng.integers(1, 30, 700)
    order = sorted(range(700), key=lambda i: (-scores[i], i))
    before = np.cumsum(sizes[order]) - sizes[order]
    assert packing.best_to_fill(scores, sizes, room).tolist() == [i for i, size in zip(order, before, strict=True) if size < room]


def test_each_different_word_is_encoded_once(monkeypatch):
    known = tokens.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    asked, encode = [], known._encode
    monkeypatch.setattr(known, "_encode", lambda words: asked.extend(words) or encode(words))
    texts = ["It's the cat. The cat's 12 « ÉTÉ »\xa0…", "", "the\x85dog--'re <|endoftext|>", "the dog's\x00 été, x\x1fy", "\u4e2d the", "ab" * 30]
    ids = [np.frombuffer(x, "<u2").tolist() for _ in range(2) for x in known.of_texts(pa.array(texts)).to_pylist()]
    assert ids == 2 * [known.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert max(asked.count(word) for word in asked if len(word) <= tokens.LONG_WORD) == 1


def test_frequent_words_stay_known(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 10)
    known = tokens.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "the cat, it's über\x1cx 12.5 " + " ".join(f"w{chr(97 + i)}" for i in range(26))
    ids = known.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(known.of(text), "<u2").tolist() == ids
    known.of(text.replace("\x1c", " "))
    assert "the" in known and len(known) <= 10


def test_tokenising_returns_its_memory():
    def taken() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    texts = [" ".join(words(i, 2000)) for i in range(600)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    encode = tokens._encode(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    pa.default_memory_pool().release_unused()
    assert sum(map(len, encode(iter([batch])))) == len(texts)
    before = taken()
    pa.default_memory_pool().release_unused()
    assert before - taken() < 2**23


def test_packing_deals_related_documents_to_one_shard(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 8000)
    rng, topics, common = random.Random(4), [words(100 + i, 60) for i in range(30)], words(99, 200)
    texts = [(i, " ".join(rng.choices(topics[i % 30], k=40) + rng.choices(common, k=40))) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    rows = packing.pack_documents(docs, window=1024).collect()
    assert len({r.sequence_id >> 32 for r in rows}) > 10
    assert {r.doc_id for r in rows} == set(range(600))
    windows = {}
    for r in rows:
        windows.setdefault(r.sequence_id, []).append(r.doc_id % 30)
    pairs = [a == b for x in windows.values() for a, b in itertools.combinations(x, 2)]
    assert sum(pairs) > 0.5 * len(pairs)  # a thirtieth if dealt at random


def test_packing_splits_copies_by_size():
    vectors = np.ones((50, packing.DIMENSIONS), np.float32)
    tree = packing.shard_tree(vectors, np.full(50, 100.0), 1000)
    assert tree.parts.tolist() == [5] and set(tree.leaves(vectors)) == {0}


def test_held_out_quality(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in queries.document_quality(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.95 * len(rows) > 30


def test_language_models_count_words_by_one_rule(spark):
    """Words with combining marks fall into parts; totals and models must agree on them."""
    texts = ["हिन्दी में लिखा", "हिन्दी में", "İzmir é café"] * 4
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.n_words for r in language_models.score_likeness(docs, docs.where("doc_id < 6")).collect()}
    assert rows == {i: len(re.findall(r"\w+", t.lower())) for i, t in enumerate(texts)}


def test_page_texts_keep_short_and_linked_parts():
    """Made-up pages: lines and links that belong to the text, and attributes with stray quotes."""
    long = ("Long text of the page. " * 20).strip()
    main = f"<div class='main'><p>{long}</p></div>"
    for body, expected in (
        (f"<div class='by'>By Ann Lee</div>{main}<div class='end'>The end.</div>", ["By Ann Lee", long, "The end."]),
        (f"<h1><a href='/x'>Headline</a></h1>{main}<h2>Sources</h2><ul><li><a href='/a'>One</a></li><li><a href='/b'>Two</a></li></ul>",
         ["Headline", long, "Sources", "One", "Two"]),
        (f"<p title=Bob's>{long}</p><p>it's two</p><p title=\"a>b\">three</p>", [long, "it's two", "three"]),
        (f"{main}<section class='share-of-market'><p>{long}</p></section><div class='share-bar'>Share this</div>", [long, long]),
    ):
        found = html_text.blocks(f"<html><body>{body}</body></html>")
        assert html_text.text_at(found, html_text.best_path(found)[0]).split("\n") == expected


def test_signed_tokens_in_long_runs():
    """Made-up tokens after a quote, an escaped line break and an encoded sign, and a long run that holds none."""
    token = "eyJ" + "a" * 20 + ".eyJ" + "b" * 20 + "." + "c" * 10
    for before in ("", '"', r"x\n", "t%3D", "Bearer "):
        assert ("signed_token", len(before), len(before + token)) in secrets.find_secrets(before + token)
    start = time.perf_counter()
    assert not [x for x in secrets.find_secrets("eyJ" * 300_000) if x[0] == "signed_token"]
    assert time.perf_counter() - start < 10  # a search from each "eyJ" would take minutes
