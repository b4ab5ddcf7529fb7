"""Secret scans with an incremental ledger of contents.

Every version of every document is known by the hash of its content.  The ledger holds
what each version of the rules found in each content, so that a run scans only the pairs
it has not seen; the findings are then joined back to all documents with that content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.session import run_dir

#: All from the BEGIN line to its END line.  Where that is missing, header lines and the
#: base64 text after BEGIN; line breaks may be escaped, as in JSON and source code.
PRIVATE_KEY = (
    r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----"
    r"(?:(?:[^-]|-(?!----(?:BEGIN|END) ))*+-----END \1PRIVATE KEY-----"
    r"|(?:(?:\s|\\+[nrt])*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:[A-Za-z0-9+/=\s]|\\+[nrt/])*+)"
)
#: Kinds in the order in which findings at the same place are listed: (pattern, least
#: length, group that the length is of).  The first three are general, the others name an issuer or format.
RULES = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 6, 2),
    "access": (r"AKIA[A-Z0-9]+", 20, 0),
    "hex": (r"[0-9a-f]{24,}", 24, 0),
    "private_key": (PRIVATE_KEY, 0, 0),
    "code_host": (r"gh[pousr]_[A-Za-z0-9]+", 40, 0),
    "chat": (r"xox[abprs]-[A-Za-z0-9-]+", 15, 0),
    # Only at the start of a run of its characters, or after an escaped one: else each "eyJ" within a run would search it anew.
    "signed_token": (r"(?:(?<![A-Za-z0-9_-])|(?<=\\[nrt])|(?<=%[0-9A-Fa-f]{2}))eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+", 30, 0),
    "url_login": (r"://[^\s/:@]+:[^\s/:@]+@", 0, 0),
}
#: Words without one of which "assign" can't match: its search for either case is slow.
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
RULES_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]
FINDINGS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
COMPILED = {kind: (re.compile(pattern, re.ASCII), least, group) for kind, (pattern, least, group) in RULES.items()}


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by start, then kind as listed; code points, end exclusive."""
    lower = text.lower()
    found = []
    for order, (kind, (pattern, least, group)) in enumerate(COMPILED.items()):
        if kind != "assign" or any(word in lower for word in ASSIGN_WORDS):
            found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # One text at a time becomes a Python string: those of a whole batch can take four times its size.
        found = [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_secrets(text.as_py())] for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(found, FINDINGS)], ["blob", "findings"])


def blob_id(text: str = "text") -> Column:
    """The content address of a text; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """(blob, findings) of the current rules; empty if the ledger doesn't exist yet."""
    schema = "blob binary, findings array<struct<kind: string, start: long, end: long>>, rules string"
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    there = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    rows = spark.read.schema(schema).parquet(ledger) if there else spark.createDataFrame([], schema)
    return rows.where(F.col("rules") == RULES_VERSION).select("blob", "findings")


def update_ledger(docs: DataFrame, ledger: str) -> DataFrame:
    """Scan the contents of ``docs`` (doc_id, text) that ``ledger`` lacks; returns (blob, findings) of all it holds.

    Of the rows with one content, that with the least doc_id is scanned, so that copies
    never meet in one task.  A run that is repeated after a failure adds nothing new.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", blob_id().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    unseen = keyed.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).join(_read_ledger(spark, ledger), "blob", "left_anti")
    texts = keyed.alias("t").join(
        unseen.alias("u"), (F.col("t.blob") == F.col("u.blob")) & F.col("t.doc_id").eqNullSafe(F.col("u.doc_id")), "left_semi"
    )
    scanned = texts.select("blob", "text").mapInArrow(_scan, "blob binary, findings array<struct<kind: string, start: long, end: long>>")
    scanned.dropDuplicates(["blob"]).withColumn("rules", F.lit(RULES_VERSION)).write.mode("append").partitionBy("rules").parquet(ledger)
    return _read_ledger(spark, ledger)


def scan_secrets(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """(doc_id, findings) of every row of ``docs`` (doc_id, text); findings are structs of kind, start and end.

    ``ledger`` is a folder that later runs pass again; without one, a new folder is made
    under the session's shared folder.  Null texts count as empty and have no findings.
    """
    found = update_ledger(docs, ledger or run_dir(docs.sparkSession, "secret_ledger"))
    return docs.select("doc_id", blob_id().alias("blob")).join(found, "blob").select("doc_id", "findings")


def redact_secrets(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in angle brackets; overlapping ones become one."""
    found = update_ledger(docs, ledger or run_dir(docs.sparkSession, "secret_ledger")).where(F.size("findings") > 0)
    found = found.select(F.col("blob").alias("__blob"), F.col("findings").alias("__findings"))
    # Walks the findings by start; done is the text so far, at the place up to which it is copied.
    redacted = F.expr("""
        aggregate(
            __findings,
            struct('' as done, 0L as at),
            (x, f) -> if(
                f.start < x.at,
                struct(x.done as done, greatest(x.at, f.end) as at),
                struct(concat(x.done, substr(text, cast(x.at + 1 as int), cast(f.start - x.at as int)), '<', f.kind, '>') as done, f.end as at)),
            x -> concat(x.done, substr(text, cast(x.at + 1 as int))))
    """)
    joined = docs.withColumn("__key", blob_id()).join(found, F.col("__key") == F.col("__blob"), "left")
    return joined.withColumn("text", F.when(F.col("__findings").isNull(), F.col("text")).otherwise(redacted)).drop("__key", "__blob", "__findings")
