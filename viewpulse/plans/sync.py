"""Sync jobs: stored analytics documents into the search index, with reconciliation.

The index is the ``index_documents`` table plus the documents this job inserted
earlier into ``out_dir`` (each run appends one batch there), so a second run over
the same inputs inserts nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.config import CHANNEL_ANALYTICS, VIDEO_ANALYTICS
from viewpulse.operators import prepare as prep
from viewpulse.operators import sync as s
from viewpulse.plans import common
from viewpulse.schemas import CHANNEL_DOC_FIELDS, VIDEO_DOC_FIELDS
from viewpulse.session import cut_lineage, run_dir
from viewpulse.sinks.batches import read_batches, write_batch
from viewpulse.sources.tables import table_scan as scan_collection

INSERTED_DDL = "doc_id string, index_name string, body string, indexed_at timestamp, doc_key string"
INDEXES = ((VIDEO_ANALYTICS, VIDEO_DOC_FIELDS), (CHANNEL_ANALYTICS, CHANNEL_DOC_FIELDS))


def _documents(spark, data_dir) -> DataFrame:
    return common.table(spark, data_dir, "sync_documents")


def table_scan(spark: SparkSession, data_dir: str, collection: str = VIDEO_ANALYTICS) -> DataFrame:
    """Every stored document of one collection, unchanged."""
    return scan_collection(_documents(spark, data_dir), collection)


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original and normalised text of each document time field."""
    return prep.normalize_document_times(_documents(spark, data_dir))


def prepare_video_docs(spark, data_dir, collection: str = VIDEO_ANALYTICS, out_dir: str | None = None) -> DataFrame:
    """Typed video documents with valid and reason; rejects are written apart."""
    out = prep.prepare_video_docs(scan_collection(_documents(spark, data_dir), collection))
    out.where(~F.col("valid")).select("doc_key", "reason").write.mode("errorifexists").parquet(
        out_dir or run_dir(spark, "video_doc_rejects")
    )
    return out


def prepare_channel_docs(spark, data_dir, collection: str = CHANNEL_ANALYTICS, out_dir: str | None = None) -> DataFrame:
    """Typed channel documents with valid and reason; rejects are written apart."""
    out = prep.prepare_channel_docs(scan_collection(_documents(spark, data_dir), collection))
    out.where(~F.col("valid")).select("doc_key", "reason").write.mode("errorifexists").parquet(
        out_dir or run_dir(spark, "channel_doc_rejects")
    )
    return out


def _prepared(documents: DataFrame) -> list[DataFrame]:
    """Per index: all documents of its collection, prepared, with their verdict."""
    return [prep.prepare_documents(scan_collection(documents, name), fields, with_entity=True) for name, fields in INDEXES]


def _keyed(prepared: list[DataFrame]) -> list[DataFrame]:
    """Per index: the valid prepared documents with index_name and doc_id."""
    return [
        s.target_ids(docs).select(F.lit(name).alias("index_name"), "doc_id", "doc_key", "others", *[n for n, _ in fields])
        for docs, (name, fields) in zip(prepared, INDEXES)
    ]


def _inserted(spark, out_dir) -> DataFrame:
    return read_batches(spark, out_dir, INSERTED_DDL)


def _index_before(spark, data_dir, out_dir, batch_id: int) -> DataFrame:
    """The index as it was before batch ``batch_id``: the stored table plus earlier inserts."""
    base = common.table(spark, data_dir, "index_documents").select("doc_id", "index_name")
    earlier = _inserted(spark, out_dir).where(F.col("batch_id") < batch_id).select("doc_id", "index_name")
    return base.unionByName(earlier)


def missing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid prepared documents whose id is absent from the index."""
    keyed = _keyed(_prepared(_documents(spark, data_dir)))
    index = common.table(spark, data_dir, "index_documents")
    both = keyed[0].select("doc_key", "index_name", "doc_id").unionByName(keyed[1].select("doc_key", "index_name", "doc_id"))
    return s.missing_documents(both, index).select("doc_key", "index_name", "doc_id")


class SyncRun:
    """One sync run: batch ``batch_id`` of inserts into ``out_dir``, with its reconciliation.

    Every result is defined against the index before this batch, so it can be
    recomputed at any time (after the insert, or after an executor loss) unchanged.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str, batch_id: int, indexed_at: datetime):
        self.spark, self.data_dir, self.out_dir, self.batch_id = spark, data_dir, out_dir, batch_id
        # Preparation is the costly step: rejects, inserts and counts all read its stored result.
        self._prepared = [cut_lineage(docs) for docs in _prepared(_documents(spark, data_dir))]
        keyed = _keyed(self._prepared)
        before = _index_before(spark, data_dir, out_dir, batch_id)
        self.before = before
        self.missing = [s.missing_documents(k, before) for k in keyed]
        self.winners = [
            s.index_rows(s.one_per_id(m), [n for n, _ in fields], indexed_at) for m, (_, fields) in zip(self.missing, INDEXES)
        ]

    def insert(self) -> None:
        write_batch(self.winners[0].unionByName(self.winners[1]), self.out_dir, self.batch_id)

    def rejected(self) -> DataFrame:
        """Documents that fail preparation, with the first field that failed."""
        rejects = [
            docs.where("not valid").select(F.lit(name).alias("index_name"), "doc_key", "reason")
            for docs, (name, _) in zip(self._prepared, INDEXES)
        ]
        return rejects[0].unionByName(rejects[1])

    @property
    def counts_path(self) -> str:
        return f"{self.out_dir}_counts/batch_id={self.batch_id}"

    def inserted(self) -> DataFrame:
        rows = _inserted(self.spark, self.out_dir).where(F.col("batch_id") == self.batch_id)
        return rows.select("index_name", "doc_id", "doc_key")

    def counts(self) -> DataFrame:
        missing = [
            m.agg(F.count(F.lit(1)).alias("missing"), F.count_distinct("doc_id").alias("inserted")).withColumn(
                "index_name", F.lit(name)
            )
            for m, (name, _) in zip(self.missing, INDEXES)
        ]
        sources = [
            docs.agg(F.count(F.lit(1)).alias("source_rows"), F.count_if(~F.col("valid")).alias("rejected")).withColumn("index_name", F.lit(name))
            for docs, (name, _) in zip(self._prepared, INDEXES)
        ]
        target_before = self.before.groupBy("index_name").agg(F.count(F.lit(1)).alias("target_before"))
        report = self.spark.createDataFrame([(n,) for n, _ in INDEXES], "index_name string")
        for part in (sources[0].unionByName(sources[1]), target_before, missing[0].unionByName(missing[1])):
            report = report.join(part, "index_name", "left")
        cols = ("source_rows", "rejected", "target_before", "missing", "inserted")
        return report.select(
            "index_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
        ).withColumn("target_after", F.col("target_before") + F.col("inserted"))


def run_sync(spark, data_dir, out_dir: str, indexed_at: datetime | None = None) -> SyncRun:
    """Prepare, find missing and insert; the next batch id follows the ones in ``out_dir``."""
    last = _inserted(spark, out_dir).agg(F.max("batch_id")).first()[0]
    stamp = indexed_at or datetime.now(timezone.utc).replace(microsecond=0)
    run = SyncRun(spark, data_dir, out_dir, (last + 1) if last is not None else 0, stamp)
    run.insert()
    write_batch(run.rejected(), f"{out_dir}_rejects", run.batch_id)
    run.counts().write.mode("errorifexists").parquet(run.counts_path)
    return run


def sync_missing(spark, data_dir, out_dir: str | None = None, indexed_at: datetime | None = None) -> DataFrame:
    """Insert missing documents, one per id; return (index_name, doc_id, doc_key) of the inserts."""
    return run_sync(spark, data_dir, out_dir or run_dir(spark, "index"), indexed_at).inserted()


def sync_counts(spark, data_dir, out_dir: str | None = None, indexed_at: datetime | None = None) -> DataFrame:
    """Run one sync and return its reconciliation counts per index (as recorded by the run)."""
    run = run_sync(spark, data_dir, out_dir or run_dir(spark, "index"), indexed_at)
    return spark.read.parquet(run.counts_path)


def refresh_search_index(spark, data_dir, out_dir: str | None = None, indexed_at: datetime | None = None) -> DataFrame:
    """Insert missing documents and return the whole index, with each body's fields beyond the required ones.

    ``inserted`` marks the documents of this run.  Documents of earlier runs in ``out_dir``
    belong to the index; those it had before stay as they are.
    """
    base = out_dir or run_dir(spark, "index")
    run = run_sync(spark, data_dir, base, indexed_at)
    stored = common.table(spark, data_dir, "index_documents").select("index_name", "doc_id", F.lit(False).alias("inserted"), "body")
    added = _inserted(spark, base).where(F.col("batch_id") <= run.batch_id)
    added = added.select("index_name", "doc_id", (F.col("batch_id") == run.batch_id).alias("inserted"), "body")
    required = {name: [field for field, _ in fields] for name, fields in INDEXES}
    return s.with_extra_fields(stored.unionByName(added), required)


# DuckDB SQL for the collection scan.
TABLE_SCAN_SQL = """
SELECT doc_key, collection, body FROM sync_documents WHERE collection = 'video_analytics'
"""


# DuckDB SQL for document preparation and sync, generated from the field lists.
_TIME_NORMALIZE_SQL = r"""CASE WHEN regexp_full_match({t}, '(\d{{4}}-\d{{1,2}}-\d{{1,2}}T\d{{1,2}}:\d{{1,2}}:\d{{1,2}})(\.\d{{1,6}})?Z?')
  AND try_strptime(regexp_extract({t}, '^(\d{{4}}-\d{{1,2}}-\d{{1,2}}T\d{{1,2}}:\d{{1,2}}:\d{{1,2}})', 1), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
  THEN strftime(try_strptime(regexp_extract({t}, '^(\d{{4}}-\d{{1,2}}-\d{{1,2}}T\d{{1,2}}:\d{{1,2}}:\d{{1,2}})', 1), '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%dT%H:%M:%SZ')
  ELSE {t} END"""


def _coerced_sql(name: str, typ: str) -> str:
    path = f"'$.\"{name}\"'"
    kind = f"json_type(body, {path})"
    text = f"(body->>{path})"
    number = f"{kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    if typ == "string":
        value = _TIME_NORMALIZE_SQL.format(t=text) if name in ("timestamp", "window_start", "window_end", "publish_date") else text
        return f"CASE WHEN {kind} = 'VARCHAR' THEN {value} WHEN {number} THEN {text} END"
    if typ == "double":
        return (
            f"CASE WHEN {number} THEN TRY_CAST({text} AS DOUBLE) "
            rf"WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') "
            f"THEN TRY_CAST(trim({text}) AS DOUBLE) END"
        )
    return (
        f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS BIGINT) "
        f"WHEN {kind} = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS BIGINT) "
        rf"WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, '[+-]?\d+') THEN TRY_CAST({text} AS BIGINT) END"
    )


def _prepare_sql(collection: str, fields) -> str:
    names = [n for n, _ in fields]
    typed = ",\n    ".join(f"CASE WHEN json_valid(body) THEN {_coerced_sql(n, t)} END AS {n}" for n, t in fields)
    reason = "coalesce(" + ", ".join(f"CASE WHEN {n} IS NULL THEN '{n}' END" for n in names) + ")"
    has_video = "coalesce(json_valid(body) AND json_type(body, '$.\"video_id\"') NOT IN ('NULL'), false)"
    return f"""
WITH typed AS (
  SELECT doc_key, {has_video} AS has_video_id,
    {typed}
  FROM sync_documents WHERE collection = '{collection}'
), checked AS (SELECT *, {reason} AS reason FROM typed)
SELECT doc_key, has_video_id, reason IS NULL AS valid, reason,
  {", ".join(f"CASE WHEN reason IS NULL THEN {n} END AS {n}" for n in names)}
FROM checked
"""


_PREPARED_VIDEO_SQL = _prepare_sql("video_analytics", VIDEO_DOC_FIELDS)
_PREPARED_CHANNEL_SQL = _prepare_sql("channel_analytics", CHANNEL_DOC_FIELDS)

PREPARE_VIDEO_DOCS_SQL = f"SELECT * EXCLUDE (has_video_id) FROM ({_PREPARED_VIDEO_SQL}) p"
PREPARE_CHANNEL_DOCS_SQL = f"SELECT * EXCLUDE (has_video_id) FROM ({_PREPARED_CHANNEL_SQL}) p"

_CANDIDATES_SQL = f"""
SELECT doc_key, 'video_analytics' AS index_name,
       CASE WHEN has_video_id THEN video_id ELSE channel_id END || '_' || window_start AS doc_id, "timestamp"
FROM ({_PREPARED_VIDEO_SQL}) v WHERE valid
UNION ALL
SELECT doc_key, 'channel_analytics', channel_id || '_' || window_start, "timestamp"
FROM ({_PREPARED_CHANNEL_SQL}) c WHERE valid
"""

MISSING_DOCUMENTS_SQL = f"""
SELECT doc_key, index_name, doc_id FROM ({_CANDIDATES_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM index_documents i WHERE i.index_name = c.index_name AND i.doc_id = c.doc_id)
"""

SYNC_MISSING_SQL = f"""
SELECT index_name, doc_id, doc_key FROM (
  SELECT *, row_number() OVER (PARTITION BY index_name, doc_id ORDER BY "timestamp" DESC NULLS LAST, doc_key) AS rn
  FROM ({_CANDIDATES_SQL}) c
  WHERE NOT EXISTS (SELECT 1 FROM index_documents i WHERE i.index_name = c.index_name AND i.doc_id = c.doc_id)
) r WHERE rn = 1
"""

SYNC_COUNTS_SQL = f"""
WITH names AS (SELECT * FROM (VALUES ('video_analytics'), ('channel_analytics')) v(index_name)),
src AS (
  SELECT 'video_analytics' AS index_name, count(*) AS source_rows, count(*) FILTER (WHERE NOT valid) AS rejected FROM ({_PREPARED_VIDEO_SQL}) v
  UNION ALL
  SELECT 'channel_analytics', count(*), count(*) FILTER (WHERE NOT valid) FROM ({_PREPARED_CHANNEL_SQL}) c
),
tgt AS (SELECT index_name, count(*) AS target_before FROM index_documents GROUP BY index_name),
mis AS (SELECT index_name, count(*) AS missing, count(DISTINCT doc_id) AS inserted FROM ({MISSING_DOCUMENTS_SQL}) m GROUP BY index_name)
SELECT n.index_name,
       CAST(coalesce(source_rows, 0) AS BIGINT) AS source_rows, CAST(coalesce(rejected, 0) AS BIGINT) AS rejected,
       CAST(coalesce(target_before, 0) AS BIGINT) AS target_before, CAST(coalesce(missing, 0) AS BIGINT) AS missing,
       CAST(coalesce(inserted, 0) AS BIGINT) AS inserted,
       CAST(coalesce(target_before, 0) + coalesce(inserted, 0) AS BIGINT) AS target_after
FROM names n LEFT JOIN src USING (index_name) LEFT JOIN tgt USING (index_name) LEFT JOIN mis USING (index_name)
"""

NORMALIZE_TIMESTAMPS_SQL = f"""
WITH f AS (SELECT * FROM (VALUES ('timestamp'), ('window_start'), ('window_end'), ('publish_date')) v(field)),
d AS (
  SELECT doc_key, field, body->>('$."' || field || '"') AS original
  FROM sync_documents, f
  WHERE json_valid(body) AND json_type(body, '$."' || field || '"') = 'VARCHAR'
)
SELECT doc_key, field, original, {_TIME_NORMALIZE_SQL.format(t="original")} AS normalized FROM d
"""
