"""Document scores by the cross-entropy difference of two n-gram models.

A target model learns from the documents that training data should resemble, a background
model from all documents.  Both count every word and word pair of the corpus, so that they
share one vocabulary.  A document's score is how much less the target model is surprised by
a word of it, on average.

No machine holds a whole model.  Documents are dealt to blocks of bounded length and n-grams
to ranges of their hashes.  Each block sends the counts of its distinct n-grams to their
ranges and gets the corpus's counts back in the same order, which are all it needs to score
its documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.words import WORD, WordHashes, ngrams

#: Characters of a block on average.  There are as many ranges as blocks.
BLOCK_CHARS = 8_000_000
NONE = np.zeros(0, np.uint64)
COUNTS = "block long, span long, grams binary, in_target binary, in_all binary"


def grams(texts: list[str]) -> list[np.ndarray]:
    """Per text the keys of its words, which are even, and then of its word pairs, which are odd."""
    known, odd = WordHashes(), np.uint64(1)
    found = []
    for text in texts:
        hashes = known.of(WORD.findall(text.lower()))
        pairs = ngrams(hashes, 2) if len(hashes) > 1 else hashes[:0]
        found.append(np.concatenate([hashes & ~odd, pairs | odd]))
    return found


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers as all their lowest bytes, then all the next ones: the high bytes of small numbers compress away."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _sizes(one_in: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Length, words and one in so many different words of each text, by the same rule as :func:`grams`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            chars, words, sampled = [], [], []
            for text in batch.column("text").to_pylist():
                found = WORD.findall(text.lower())
                hashes = np.unique(known.of(found))
                chars.append(len(text))
                words.append(len(found))
                sampled.append((hashes[hashes % np.uint64(one_in) == 0] >> np.uint64(1)).astype(np.int64))
            columns = [batch.column("doc_id"), pa.array(chars, pa.int64()), pa.array(words, pa.int64()), pa.array(sampled, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "chars", "words", "sampled"])

    return run


def _documents(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents of a block and whether each is a target; a row without text names a target."""
    named = pc.is_null(block["text"])
    docs = block.filter(pc.invert(named))
    return docs, pc.is_in(docs["doc_id"], value_set=block.filter(named)["doc_id"].combine_chunks()).to_numpy()


def _count(spans: int) -> Callable[[pa.Table], pa.Table]:
    """The counts of a block's distinct n-grams in ascending order, a row for each range of hashes."""

    def run(block: pa.Table) -> pa.Table:
        docs, is_target = _documents(block)
        found = grams(docs["text"].to_pylist())
        keys, places = np.unique(np.concatenate([NONE, *found]), return_inverse=True)
        target = np.repeat(is_target, [len(x) for x in found])
        in_all = np.bincount(places, minlength=len(keys))
        in_target = np.bincount(places[target], minlength=len(keys))
        span = ((keys >> np.uint64(32)) * np.uint64(spans) >> np.uint64(32)).astype(np.int64)
        used, first = np.unique(span, return_index=True)
        cuts = list(zip(first, [*first[1:], len(keys)], strict=True)) if len(used) else []
        return pa.table({
            "block": pa.array([block["block"][0].as_py()] * len(used), pa.int64()),
            "span": pa.array(used, pa.int64()),
            "grams": pa.array([_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in cuts], pa.binary()),
            **{name: pa.array([_packed(x[a:b]) for a, b in cuts], pa.binary()) for name, x in (("in_target", in_target), ("in_all", in_all))},
        })

    return run


def _total(span: pa.Table) -> pa.Table:
    """The counts of a range's n-grams over all blocks, for each block in the order it sent them."""
    sent = [np.cumsum(_unpacked(x.as_py()), dtype=np.uint64) for x in span["grams"]]
    keys, places = np.unique(np.concatenate(sent), return_inverse=True)
    ends = np.cumsum([len(x) for x in sent])
    columns = {"block": span["block"], "span": span["span"]}
    for name in ("in_target", "in_all"):
        counts = np.concatenate([_unpacked(x.as_py()) for x in span[name]])
        total = np.bincount(places, counts, len(keys))[places]
        columns[name] = pa.array([_packed(x) for x in np.split(total, ends[:-1])], pa.binary())
    return pa.table(columns)


def mean_loss(words: np.ndarray, pairs: np.ndarray, total: float, scale: float, vocabulary: int, pair_weight: float = 0.7) -> float:
    """Mean negative log probability of a text's words, given the counts of its words and word pairs.

    ``scale`` brings both models to the same number of words, so that smoothing weighs the
    same in each.  ``vocabulary`` is the number of different words that both know.
    """
    alone = (words * scale + 0.1) / (max(total, 1.0) * scale + 0.1 * vocabulary)
    after = alone[1:] * (1 - pair_weight) + pair_weight * (pairs * scale + alone[1:]) / (words[:-1] * scale + 1)
    return float(-(np.log(alone[0]) + np.log(after).sum()) / len(words))


def _score(target_words: int, all_words: int, vocabulary: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    scale = target_words / max(all_words, 1)

    def run(block: pa.Table, totals: pa.Table) -> pa.Table:
        docs, is_target = _documents(block)
        found = grams(docs["text"].to_pylist())
        places = np.unique(np.concatenate([NONE, *found]), return_inverse=True)[1]
        totals = totals.sort_by("span")
        near, far = (
            np.concatenate([NONE, *map(_unpacked, totals[name].to_pylist())])[places].astype(float) for name in ("in_target", "in_all")
        )
        out, end = [], 0
        for keys, target in zip(found, is_target.tolist(), strict=True):
            start, end = end, end + len(keys)
            n = (len(keys) + 1) // 2
            if not n:
                out.append((0, 0.0, 0.0))
                continue
            _, own, times = np.unique(keys, return_inverse=True, return_counts=True)
            own = times[own]  # each text is scored as if the models hadn't seen it
            a, b = np.maximum(near[start:end] - own * target, 0), np.maximum(far[start:end] - own, 0)
            out.append((n, mean_loss(a[:n], a[n:], target_words - n * target, 1.0, vocabulary), mean_loss(b[:n], b[n:], all_words - n, scale, vocabulary)))
        n, target_loss, background_loss = zip(*out, strict=True) if out else ((), (), ())
        return pa.table({
            "doc_id": docs["doc_id"], "n_words": pa.array(n, pa.int64()),
            "target_loss": pa.array(target_loss, pa.float64()), "background_loss": pa.array(background_loss, pa.float64()),
        })

    return run


def score_likeness(docs: DataFrame, target: DataFrame, sampled_words: int = 256) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by its likeness to the documents whose doc_id ``target`` holds.

    Returns doc_id, n_words, target_loss and background_loss (nats per word) and score,
    their difference: above 0 if the target model fits better.  Each text is scored as if
    the models had not seen it.  Smoothing needs the number of different words, which is
    estimated by counting one in ``sampled_words`` of them over the whole corpus.  Null texts and texts without words have losses and score 0.
    Repeated rows count as often as they occur.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    wanted = target.select("doc_id").where("doc_id is not null").distinct()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sizes = texts.mapInArrow(_sizes(sampled_words), f"doc_id {kind}, chars long, words long, sampled array<long>")
    sizes = sizes.join(wanted.withColumn("target", F.lit(True)), "doc_id", "left")
    # The first element of a document carries its sizes, the others its sampled words.
    rows = sizes.select("chars", "words", "target", F.posexplode(F.concat(F.array(F.lit(-1).cast("long")), "sampled")).alias("place", "word"))
    once, word = F.col("place") == 0, F.when(F.col("place") > 0, F.col("word"))
    sums = [F.sum(F.when(once, F.col("chars"))), F.sum(F.when(once, F.col("words"))), F.sum(F.when(once & F.col("target"), F.col("words")))]
    chars, all_words, target_words, sampled = (x or 0 for x in rows.agg(*sums, F.count_distinct(word)).first())
    vocabulary = max(1, sampled * sampled_words)
    n = chars // BLOCK_CHARS + 1
    # Targets go to the blocks as rows without text, so that texts move once: Spark reuses this exchange for counting and scoring.
    rows = texts.union(wanted.select("doc_id", F.lit(None).cast("string")))
    blocks = rows.withColumn("block", F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), "text")), F.lit(n))).repartition("block")
    counts = blocks.groupBy("block").applyInArrow(_count(n), COUNTS)
    totals = counts.groupBy("span").applyInArrow(_total, "block long, span long, in_target binary, in_all binary")
    scored = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        _score(target_words, all_words, vocabulary), f"doc_id {kind}, n_words long, target_loss double, background_loss double"
    )
    return scored.withColumn("score", F.col("background_loss") - F.col("target_loss"))
