"""Document quality by a sparse rule ensemble.

Shallow trees are grown on text statistics of labelled documents; each path from a root to
a node is a rule, a conjunction of comparisons.  A lasso logistic regression keeps the
rules that matter.  The result is a Spark column expression, so that scoring is one
projection of the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX = "__stat_"
WORDS = "__word_count"
#: Labelled documents that a model is fitted on at most, chosen by the hash of their id.
TRAINING_ROWS = 20_000


def statistics(text: str = "text") -> dict[str, Column]:
    """Text statistics by column name, given the number of words in WORDS; all are 0 for a null or empty text."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.col(WORDS)

    def per_word(pattern: str) -> Column:
        return F.coalesce(F.regexp_count(body, F.lit(pattern)) / F.nullif(words, F.lit(0)), F.lit(0.0))

    found = {
        "words": F.log1p(words.cast("double")),
        "word_length": F.coalesce(F.length(body) / F.nullif(words, F.lit(0)), F.lit(0.0)),
        "shouted": per_word(r"\p{Lu}{2,}"),
        "symbol_runs": per_word(r"[^\p{L}\p{N}\s]{2,}"),
        "lone_symbols": per_word(r"(?<!\S)[^\p{L}\p{N}\s](?!\S)"),
        "repeated": per_word(r"(?<!\S)(\S+)(?=\s+\1(?!\S))"),
        "numbers": per_word(r"\p{N}+"),
        "lines": per_word(r"\n"),
    }
    return {PREFIX + name: column.cast("double") for name, column in found.items()}


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of :func:`statistics`.

    They leave through a generator: a filter on a score would else be rewritten to compute
    the statistics anew for every comparison of every rule.
    """
    counted = docs.withColumn(WORDS, F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")))
    return counted.select(*[F.col(f"`{c}`") for c in docs.columns], F.inline(F.array(F.struct(*[x.alias(n) for n, x in statistics().items()]))))


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a rule is a set of (statistic, is at most, threshold)."""

    intercept: float
    rules: dict[frozenset[tuple[str, bool, float]], float] = field(default_factory=dict)

    def score(self) -> Column:
        """The probability of label 1, from the columns of :func:`statistics`."""
        weights = [F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.rules.items()]
        return 1 / (1 + F.exp(-reduce(Column.__add__, weights, F.lit(self.intercept))))


def holds(rule: frozenset[tuple[str, bool, float]]) -> Column:
    """Whether a row's statistics meet every comparison of ``rule``."""
    return reduce(Column.__and__, [F.col(name) <= limit if at_most else F.col(name) > limit for name, at_most, limit in sorted(rule)])


def _paths(node, names: list[str], above: frozenset = frozenset()) -> set[frozenset]:
    """The rules of a fitted tree below ``node``; of comparisons with one statistic, the tightest."""
    found = {above} if above else set()
    if node.subtreeDepth():
        split = node.split()
        name, limit = names[split.featureIndex()], split.threshold()
        for at_most, child in ((True, node.leftChild()), (False, node.rightChild())):
            wider = {x for x in above if x[:2] == (name, at_most)}
            found |= _paths(child, names, above - wider | {(name, at_most, limit)})
    return found


def fit(docs: DataFrame, labels: DataFrame, trees: int = 8, depth: int = 3, penalty: float = 1e-3, max_rows: int = TRAINING_ROWS) -> RuleModel:
    """A model of ``labels`` (doc_id, quality 0 or 1) from the texts of ``docs`` (doc_id, text).

    At most ``max_rows`` labels are used, chosen by the hash of their doc_id.  Null labels
    and labels without a document are ignored.  If the labels left are all alike, or none,
    every document scores their mean, or 0.5.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    names = list(statistics())
    # Bounded by max_rows, so it can go to every task: the texts then need no shuffle.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # Few partitions, as every step of both fits is a job over these few numbers.
    rows = with_statistics(labelled).select("label", *names).repartition(4).persist()
    try:
        mean = rows.agg(F.avg("label")).first()[0]
        if mean in (None, 0.0, 1.0):
            return RuleModel({None: 0.0, 0.0: -10.0, 1.0: 10.0}[mean])
        forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7).fit(
            VectorAssembler(inputCols=names, outputCol="features").transform(rows)
        )
        rules = sorted(set().union(*(_paths(tree._call_java("rootNode"), names) for tree in forest.trees)), key=sorted)
        flags = rows.select("label", *[holds(rule).cast("double").alias(f"rule{i}") for i, rule in enumerate(rules)])
        line = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=40).fit(
            VectorAssembler(inputCols=flags.columns[1:], outputCol="features").transform(flags).select("label", "features")
        )
        weights = dict(zip(rules, line.coefficients.toArray().tolist(), strict=True))
        return RuleModel(line.intercept, {rule: weight for rule, weight in weights.items() if weight})
    finally:
        rows.unpersist()


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """(doc_id, score) of every row of ``docs`` (doc_id, text); score is 0 to 1, higher for better text."""
    return with_statistics(docs.select("doc_id", "text")).select("doc_id", model.score().alias("score"))


def keep_quality(docs: DataFrame, model: RuleModel, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more."""
    return with_statistics(docs).where(model.score() >= least).drop(*statistics())
