"""Copying prepared documents that the search index lacks.

Ids are compared only, never values: a target document with other values blocks the
copy.  Existing index documents are never changed or removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.jsontext import is_json_object_text, strict_variant


def target_ids(prepared: DataFrame) -> DataFrame:
    """Valid prepared rows (from ``prepare_documents(..., with_entity=True)``) with ``doc_id``.

    The entity is video_id when the body holds one, else channel_id; then '_' and the
    normalised window_start.
    """
    entity = F.when(F.col("has_video_id"), F.col("entity_id")).otherwise(F.col("channel_id"))
    return prepared.where("valid").withColumn("doc_id", F.concat(entity, F.lit("_"), F.col("window_start")))


def missing_documents(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Candidates (with ``index_name``, ``doc_id``) whose id the index lacks; duplicates kept."""
    existing = index.select("index_name", "doc_id")
    return candidates.join(existing, ["index_name", "doc_id"], "left_anti")


def one_per_id(missing: DataFrame) -> DataFrame:
    """One document per (index_name, doc_id): greatest normalised timestamp, ties by doc_key.

    ``row_number() <= 1`` plans a group limit that runs partially before the shuffle,
    so an id shared by many documents never gathers them all in one task.
    """
    w = Window.partitionBy("index_name", "doc_id").orderBy(F.col("timestamp").desc_nulls_last(), F.col("doc_key").asc())
    return missing.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 1).drop("_rn")


def index_rows(winners: DataFrame, fields: list[str], indexed_at) -> DataFrame:
    """Index documents (doc_id, index_name, body, indexed_at, doc_key) of the chosen documents.

    The body holds the prepared ``fields`` and, unchanged, all other members of the source but its ``_id``.
    """
    prepared = F.to_json(F.struct(*[F.col(f) for f in fields]))
    whole = F.concat(F.regexp_replace(prepared, r"\}$", ","), F.expr("substr(others, 2)"))
    return winners.select(
        "doc_id",
        "index_name",
        F.when(F.col("others") != "{}", whole).otherwise(prepared).alias("body"),
        F.lit(indexed_at).cast("timestamp").alias("indexed_at"),
        "doc_key",
    )


def with_extra_fields(index: DataFrame, required: dict[str, list[str]]) -> DataFrame:
    """Add ``extra_fields``: each top-level member of ``body`` that its index doesn't require, as text.

    A JSON string gives its text, null gives null and anything else its JSON text.  The map is
    null for a body that is no JSON object and for an index that ``required`` doesn't name.
    """
    rows = index.select("*", F.when(is_json_object_text(F.col("body")), strict_variant(F.col("body"))).alias("_v"))
    members = F.try_variant_get("_v", "$", "map<string, variant>")

    def text(_, value: Column) -> Column:
        is_text = F.schema_of_variant(value) == "STRING"
        return F.when(is_text, F.try_variant_get(value, "$", "string")).when(~F.is_variant_null(value), F.to_json(value))

    extra = F.lit(None).cast("map<string, string>")
    for name, fields in required.items():
        names = F.array(*map(F.lit, fields))
        others = F.map_filter(members, lambda member, _: ~F.array_contains(names, member))
        extra = F.when(F.col("index_name") == name, F.transform_values(others, text)).otherwise(extra)
    return rows.select(*index.columns, extra.alias("extra_fields"))
