"""The operators applied to whole tables: functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm import (
    decontamination,
    exact_copies,
    fingerprints,
    html_text,
    language_models,
    licenses,
    near_duplicates,
    packing,
    quality,
    secrets,
    source_divergence,
    token_counts,
)
from viewpulse.session import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of near-duplicates of every document."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def held_out() -> Column:
    """A fifth of the documents, by the CRC-32 of their id, whose labels no model may see."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model of the labels outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    model = quality.fit(docs, _table(spark, data_dir, "labels").where(~held_out()))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: numbers of the general kinds, a digest of their places, and all places."""
    found = secrets.scan_secrets(_table(spark, data_dir, "documents"))
    places = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    base = "filter(findings, x -> x.kind in ('assign', 'access', 'hex'))"
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(findings, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(F.expr(places.format(base)), 256).alias("base_sha256"),
        F.expr(places.format("findings")).alias("spans"),
    )


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, also with other numbers, names or units."""
    return decontamination.benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in windows of 2048 tokens, one row per piece."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their texts with the next document's start as their ending."""
    return fingerprints.fingerprint_edits(_table(spark, data_dir, "documents"))


def document_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to those that are labelled good and not toxic."""
    good = _table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return language_models.score_likeness(_table(spark, data_dir, "documents"), good)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_text.extract_text(_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts and the one of them that stays."""
    return exact_copies.exact_copies(_table(spark, data_dir, "documents"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of a language differ, and the terms that set each apart."""
    return source_divergence.source_divergence(_table(spark, data_dir, "documents"))
