"""The refreshed search index is whole, keeps old documents and shows fields beyond the required ones."""

import json

from viewpulse.plans import sync
from viewpulse.schemas import CHANNEL_DOC_FIELDS, VIDEO_DOC_FIELDS

REQUIRED = {"video_analytics": VIDEO_DOC_FIELDS, "channel_analytics": CHANNEL_DOC_FIELDS}


def as_value(text):
    """A JSON value from its text, or the text itself where it was a plain string."""
    try:
        return json.loads(text) if text is not None else None
    except ValueError:
        return text


def test_whole_index_with_extra_fields(spark, sf001, tmp_path):
    rows = sync.refresh_search_index(spark, sf001, str(tmp_path / "index")).collect()
    old = {(r.index_name, r.doc_id): r.body for r in spark.read.parquet(f"{sf001}/index_documents.parquet").collect()}
    new = {(r.index_name, r.doc_id) for r in sync.sync_missing(spark, sf001).collect()}
    assert {(r.index_name, r.doc_id): r.body for r in rows if not r.inserted} == old
    assert new and {(r.index_name, r.doc_id) for r in rows if r.inserted} == new and len(rows) == len(old) + len(new)
    for r in rows:
        body = json.loads(r.body)
        names = {n for n, _ in REQUIRED[r.index_name]}
        extra = {n: v for n, v in body.items() if n not in names}
        assert "_id" not in body or not r.inserted
        assert r.extra_fields.keys() == extra.keys()
        assert all(r.extra_fields[n] == v if isinstance(v, str) else as_value(r.extra_fields[n]) == v for n, v in extra.items())
    again = sync.refresh_search_index(spark, sf001, str(tmp_path / "index"))
    assert again.count() == len(rows) and again.where("inserted").count() == 0


def test_inserted_documents_keep_their_extra_fields(spark, sf001, tmp_path):
    """A stored document under a made-up id, with members that the index doesn't require."""
    inserted = sync.sync_missing(spark, sf001).where("index_name = 'video_analytics'").first()
    docs = spark.read.parquet(f"{sf001}/sync_documents.parquet")
    body = json.loads(docs.where(docs.doc_key == inserted.doc_key).first().body)
    extra = {"source": "import", "marks": [1, {"a": None}], "rank": 2.5, "note": None}
    body |= {"video_id": "made-up", **extra}
    spark.createDataFrame([("k", "video_analytics", json.dumps(body))], docs.schema).write.parquet(f"{tmp_path}/sync_documents.parquet")
    spark.read.parquet(f"{sf001}/index_documents.parquet").limit(0).write.parquet(f"{tmp_path}/index_documents.parquet")
    (row,) = sync.refresh_search_index(spark, str(tmp_path)).collect()
    assert row.inserted and row.doc_id.startswith("made-up_")
    assert {n: v if n == "source" else as_value(v) for n, v in row.extra_fields.items()} == extra
    assert {n: v for n, v in json.loads(row.body).items() if n in extra} == extra


def test_bodies_that_are_no_objects(spark):
    from viewpulse.operators.sync import with_extra_fields

    bodies = ['{"a": 1, "b": "x", "c": null, "d": [1, {"e": "f"}], "g": true}', "[1]", "junk", '{"a": 1}', '{"a": 1} x']
    rows = [("i", b) for b in bodies] + [("other", bodies[0])]
    got = [r.extra_fields for r in with_extra_fields(spark.createDataFrame(rows, "index_name string, body string"), {"i": ["a"]}).collect()]
    assert got == [{"b": "x", "c": None, "d": '[1,{"e":"f"}]', "g": "true"}, None, None, {}, None, None]
