"""Benchmark decontamination by template windows.

Numbers, names and units are replaced by typed placeholders, so that a question asked with
other values keeps its template.  Windows of template words are joined by hash.  Windows
that lie at about the same distance in document and item form one passage, so that words
may be inserted or left out.  It counts if it covers enough of the item and if each value
of the item stands for one value in the document throughout.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.words import WordHashes, ngrams

#: Words, and the signs that end a sentence or a line.
PIECE = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d]\w*|[.!?:\n%€$£°]")
UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t oz lb ml cl l s sec min h hr hrs day days week weeks month months year years "
    "hour hours minute minutes second seconds meter meters metre metres mile miles foot feet inch inches gram grams "
    "liter liters litre litres dollar dollars cent cents euro euros pound pounds percent degree degrees".split()
) | frozenset("%€$£°")
WORD_KIND, NAME, NUMBER, UNIT, END, CAPITAL = range(6)
#: Words by which the distance between document and item may change within a passage.
APART = 8
#: Bits of the filter that tells which windows can occur in an item at all: 2 MB, whatever the benchmark's size.
FILTER_BITS = 1 << 24


#: Whether each value of the item stands for one in the document.  A name may come with more or fewer of its words.
CONSISTENT = """forall({0}, x -> forall({0}, y -> x.slots <> y.slots or x.doc_slots = y.doc_slots
    or arrays_overlap(split(x.doc_slots, ' '), split(y.doc_slots, ' '))))"""
#: Joins the runs of matching words at neighbouring distances, the longest first, as far as their values agree.
JOINED_RUNS = f"""aggregate(
    array_sort(runs),
    struct(cast(null as bigint) as start, cast(array() as array<bigint>) as places, filter(runs[0].values, x -> false) as values),
    (done, run) -> if(
        {CONSISTENT.format("array_union(done.values, run.values)")},
        struct(
            if(done.start is null or array_min(run.places) < array_min(done.places), run.start, done.start) as start,
            array_union(done.places, run.places) as places,
            array_union(done.values, run.values) as values),
        done))"""
CHANGED_VALUES = """size(array_distinct(passage.values.slots))
    - size(array_distinct(filter(passage.values, x -> x.slots = x.doc_slots).slots))"""


class PieceCodes(WordHashes):
    """A piece's hash with its kind in the low three bits; CAPITAL if it is one of ``ordinary`` words but for its capital."""

    def __init__(self, ordinary: frozenset[str] = frozenset()):
        super().__init__()
        self.ordinary = ordinary

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        first = piece[0]
        if piece in UNITS:
            kind = UNIT
        elif first in ".!?:\n":
            kind = END
        elif first.isdigit():
            kind = NUMBER
        else:
            kind = WORD_KIND if not first.isupper() else CAPITAL if piece.lower() in self.ordinary else NAME
        self[piece] = value = (xxhash.xxh3_64_intdigest(piece.lower()) & ~7) | kind
        return value


def template(text: str, codes: PieceCodes, names_first: bool = True) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """(codes, kinds, pieces) of the words of ``text``.

    A capitalised word is a name; at the start of a sentence or a line only if it is no
    ordinary word, and never without ``names_first``.  A unit is one only next to a number.  Placeholders of a type share one code.  The piece of each word of a
    name is the whole name.
    """
    pieces = PIECE.findall(text)
    values = codes.of(pieces)
    kinds = (values & np.uint64(7)).astype(np.int8)
    before = np.concatenate([[END], kinds[:-1]])
    after = np.concatenate([kinds[1:], [END]])
    kinds[((kinds == CAPITAL) | (kinds == NAME) & (not names_first)) & (before == END)] = WORD_KIND
    kinds[kinds == CAPITAL] = NAME
    kinds[(kinds == UNIT) & (before != NUMBER) & (after != NUMBER)] = WORD_KIND
    values = np.where(kinds == WORD_KIND, values | np.uint64(7), kinds.astype(np.uint64))
    named = np.flatnonzero(kinds == NAME)
    for run in np.split(named, np.flatnonzero(np.diff(named) > 1) + 1):
        if len(run) > 1:
            pieces[run[0] : run[-1] + 1] = [" ".join(pieces[run[0] : run[-1] + 1])] * len(run)
    kept = np.flatnonzero(kinds != END)
    return values[kept], kinds[kept], [pieces[i] for i in kept] if (kinds[kept] != WORD_KIND).any() else []


def _lower_case_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {x for text in batch.column("text").to_pylist() for x in PIECE.findall(text) if x[0].islower()}
        yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["word"])


def _windows(size: int, ordinary: frozenset[str], wanted: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, mark, words, at, window, slots) of each window; with ``wanted`` only of those its filter holds.

    Without ``wanted``, windows also come with the first words of sentences as they are, for
    texts that have these in lower case.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = PieceCodes(ordinary)
        for batch in batches:
            rows, words, at, windows, slots = [], [], [], [], []
            texts = batch.column("text").to_pylist()
            for row, text, names_first in [(i, x, first) for first in ((True, False) if wanted is None else (True,)) for i, x in enumerate(texts)]:
                values, kinds, pieces = template(text, codes, names_first)
                if len(values) < size:
                    continue
                hashes = ngrams(values, size)
                literal = np.convolve(kinds == WORD_KIND, np.ones(size, np.int64), "valid")
                good = 2 * literal >= size  # a run of placeholders is no question
                if wanted is not None:
                    spots = (hashes % np.uint64(FILTER_BITS)).astype(np.int64)
                    good &= (wanted[spots >> 6] >> (spots & 63).astype(np.uint64)) & np.uint64(1) > 0
                for i in np.flatnonzero(good).tolist():
                    rows.append(row)
                    words.append(len(values))
                    at.append(i)
                    windows.append(hashes[i])
                    slots.append([pieces[j] for j in range(i, i + size) if kinds[j] != WORD_KIND] if pieces else [])
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("mark").take(rows), pa.array(words, pa.int64()), pa.array(at, pa.int64()),
                 pa.array(np.array(windows, np.uint64).view(np.int64)), pa.array(slots, pa.list_(pa.string()))],
                ["id", "mark", "words", "at", "window", "slots"],
            )

    return run


def _windows_of(table: DataFrame, key: str, size: int, ordinary: frozenset[str], wanted: np.ndarray | None = None) -> DataFrame:
    kind = table.schema[key].dataType.simpleString()
    return table.select(F.col(key).alias("id"), F.coalesce("text", F.lit("")).alias("text")).select(
        "id", F.xxhash64("text").alias("mark"), "text"
    ).mapInArrow(_windows(size, ordinary, wanted), f"id {kind}, mark long, words long, at long, window long, slots array<string>")


def _passages(docs: DataFrame, benchmark: DataFrame, size: int, min_words: int, min_share: float) -> DataFrame:
    lower = benchmark.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_lower_case_words, "word string").distinct()
    ordinary = frozenset(row.word for row in lower.collect())  # the benchmark's vocabulary
    items = _windows_of(benchmark, "item_id", size, ordinary).distinct()
    bits = np.zeros(FILTER_BITS >> 6, np.uint64)
    spot = F.pmod(F.expr(f"window & {FILTER_BITS - 1}"), F.lit(FILTER_BITS))
    words = items.select(spot.alias("spot")).groupBy(F.expr("spot >> 6").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(spot & 63 as int))")).alias("bits")
    )
    for word, value in words.collect():  # FILTER_BITS / 64 rows at most
        bits[word] = value & (2**64 - 1)
    found = _windows_of(docs, "doc_id", size, ordinary, bits).select(
        F.col("id").alias("doc_id"), "mark", F.col("at").alias("doc_at"), "window", F.col("slots").alias("doc_slots")
    )
    items = items.select(F.col("id").alias("item_id"), F.col("mark").alias("item_mark"), F.col("words").alias("item_words"), "at", "window", "slots")
    pair = ["doc_id", "mark", "item_id", "item_mark", "item_words"]
    runs = (
        found.join(items, "window")
        .groupBy(*pair, (F.col("doc_at") - F.col("at")).alias("start"))
        .agg(
            F.array_distinct(F.flatten(F.collect_set(F.expr(f"sequence(at, at + {size - 1})")))).alias("places"),
            F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("slots", "doc_slots")))).alias("values"),
        )
    )
    near = Window.partitionBy(*pair).orderBy("start").rangeBetween(0, APART)
    needed = F.least(F.lit(min_words), F.ceil(F.col("item_words") * min_share))
    return (
        runs.withColumn("most", F.sum(F.size("places")).over(near))
        .withColumn("runs", F.collect_list(F.struct((-F.size("places")).alias("order"), "start", "places", "values")).over(near))
        .where(F.col("most") >= needed)
        .select(*pair, F.expr(JOINED_RUNS).alias("passage"))
        .select(*pair, "passage.start", F.size("passage.places").cast("long").alias("matched_words"), F.expr(CHANGED_VALUES).cast("long").alias("changed_values"))
        .where(F.col("matched_words") >= needed)
    )


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_words: int = 13, min_share: float = 0.8
) -> DataFrame:
    """Benchmark items found in ``docs`` (doc_id, text): one row per document and item of ``benchmark`` (item_id, text).

    An item is found if a passage matches ``min_words`` of its words, or ``min_share`` of a
    shorter item, by windows of ``window`` words; up to APART words may be inserted or left
    out between these.  Returns doc_id, item_id, start (the word
    of the document where the item's first would stand), matched_words, item_words and
    changed_values, the number of values that differ between item and document; of several
    passages, the one with most matched words, then the first.

    Null texts count as empty; items and documents of fewer than ``window`` words can't
    match.  Repeated rows give one row per doc_id and item_id.
    """
    best = F.struct("matched_words", -F.col("start"), "start", "item_words", "changed_values")
    return (
        _passages(docs, benchmark, window, min_words, min_share)
        .groupBy("doc_id", "item_id").agg(F.max(best).alias("best"))
        .select("doc_id", "item_id", "best.start", "best.matched_words", "best.item_words", "best.changed_values")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, min_words: int = 13, min_share: float = 0.8) -> DataFrame:
    """The rows of ``docs`` in which :func:`benchmark_leaks` finds no item."""
    leaks = _passages(docs, benchmark, window, min_words, min_share).select(F.col("mark").alias("__mark")).distinct()
    marked = docs.withColumn("__text", F.xxhash64(F.coalesce("text", F.lit(""))))
    return marked.join(leaks, F.col("__text") == F.col("__mark"), "left_anti").drop("__text")
