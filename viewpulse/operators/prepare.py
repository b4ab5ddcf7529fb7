"""Preparing stored analytics documents for the search index.

A body is parsed once into a VARIANT; each required field is then typed from the
variant's own JSON type, so numbers, numeric text, booleans, objects and nulls are
told apart exactly.  Time fields are normalised first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.jsontext import strict_variant
from viewpulse.functions.timestamps import normalize_time_text
from viewpulse.schemas import CHANNEL_DOC_FIELDS, DOCUMENT_TIME_FIELDS, VIDEO_DOC_FIELDS

_NUMBER_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
DECIMAL_TEXT_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_TEXT_PATTERN = r"^[+-]?\d+\z"


def field_type(value: Column) -> Column:
    """JSON type name of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, OBJECT…, VOID."""
    return F.schema_of_variant(value)


def _typed(member: str, kind: str, text: str, typ: str, time_field: bool) -> Column:
    """A member typed as ``typ`` from its variant, JSON type name and text columns."""
    is_number = F.col(kind).rlike(_NUMBER_TYPE)
    is_string = F.col(kind) == F.lit("STRING")
    t = F.col(text)
    if typ == "string":
        return F.when(is_string, normalize_time_text(t) if time_field else t).when(is_number, t)
    if typ == "double":
        return F.when(is_number, F.try_variant_get(F.col(member), "$", "double")).when(
            is_string & t.rlike(DECIMAL_TEXT_PATTERN), F.trim(t).try_cast("double")
        )
    return F.when(is_number, F.try_variant_get(F.col(member), "$", "bigint")).when(
        is_string & t.rlike(INTEGER_TEXT_PATTERN), t.try_cast("bigint")
    )


def _others(body: Column, names: list[str]) -> Column:
    """The members of a body but for ``names`` and the source's own ``_id``, as JSON text."""
    members = F.try_variant_get(body, "$", "map<string, variant>")
    return F.to_json(F.map_filter(members, lambda name, _: ~name.isin("_id", *names)))


def prepare_documents(docs: DataFrame, fields: list[tuple[str, str]], *, with_entity: bool = False) -> DataFrame:
    """Typed documents with ``valid`` and ``reason`` (the first field that failed).

    The body is parsed once; members, their JSON types and texts, the typed values and
    the verdict are computed in successive projections, so no expression repeats
    another's subtree.  ``with_entity`` adds ``has_video_id``: whether the body holds a
    non-null ``video_id`` member, which decides the entity of the document id, and
    ``entity_id``, that member as text, and ``others``, all members beyond ``fields`` and
    ``_id`` as a JSON object.
    """
    names = [n for n, _ in fields]
    v = strict_variant(F.col("body"))
    stage = docs.select("doc_key", v.alias("_v"))
    vid = F.try_variant_get(F.col("_v"), '$["video_id"]', "variant")
    extra = [(vid.isNotNull() & ~F.is_variant_null(vid)).alias("has_video_id"), F.try_variant_get(vid, "$", "string").alias("entity_id"), _others(F.col("_v"), names).alias("others")] if with_entity else []
    keep = ["has_video_id", "entity_id", "others"] if with_entity else []
    stage = stage.select(
        "doc_key",
        *extra,
        *[F.try_variant_get(F.col("_v"), f'$["{n}"]', "variant").alias(f"_m{i}") for i, n in enumerate(names)],
    )
    stage = stage.select(
        "doc_key",
        *keep,
        *[c for i in range(len(names)) for c in (
            F.col(f"_m{i}"),
            field_type(F.col(f"_m{i}")).alias(f"_k{i}"),
            F.try_variant_get(F.col(f"_m{i}"), "$", "string").alias(f"_s{i}"),
        )],
    )
    stage = stage.select(
        "doc_key",
        *keep,
        *[
            _typed(f"_m{i}", f"_k{i}", f"_s{i}", typ, name in DOCUMENT_TIME_FIELDS).alias(name)
            for i, (name, typ) in enumerate(fields)
        ],
    )
    failed = F.array(*[F.col(n).isNull() for n in names])
    stage = stage.withColumn("_first", F.array_position(failed, True))
    reason = F.when(F.col("_first") > 0, F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_first").cast("int")))
    stage = stage.select("doc_key", *keep, *names, reason.alias("reason"))
    verdict = F.struct(
        F.col("reason").isNull().alias("valid"),
        F.col("reason").alias("reason"),
        *[F.when(F.col("reason").isNull(), F.col(n)).alias(n) for n in names],
    )
    # The verdict leaves through a generator: filters on it (such as valid) then stay
    # above it instead of being rewritten into the per-field expressions below, which
    # would make Catalyst's constraint inference grow without bound.
    return stage.select("doc_key", *keep, F.inline(F.array(verdict)))


def prepare_video_docs(docs: DataFrame) -> DataFrame:
    """Video analytics documents: 18 required, coerced fields."""
    return prepare_documents(docs, VIDEO_DOC_FIELDS)


def prepare_channel_docs(docs: DataFrame) -> DataFrame:
    """Channel analytics documents: 11 required, coerced fields."""
    return prepare_documents(docs, CHANNEL_DOC_FIELDS)


def normalize_document_times(docs: DataFrame) -> DataFrame:
    """One row per (document, time field present as a JSON string): original and normalised text."""
    v = strict_variant(F.col("body"))
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("field"), F.try_variant_get(v, f'$["{name}"]', "variant").alias("value"))
            for name in DOCUMENT_TIME_FIELDS
        ]
    )
    rows = docs.select("doc_key", F.explode(entries).alias("e")).where(
        field_type(F.col("e.value")) == F.lit("STRING")
    )
    original = F.try_variant_get(F.col("e.value"), "$", "string")
    return rows.select(
        "doc_key", F.col("e.field").alias("field"), original.alias("original"), normalize_time_text(original).alias("normalized")
    )
