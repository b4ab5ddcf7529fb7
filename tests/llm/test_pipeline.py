"""The corpus pipeline from raw documents to packed windows."""

import pytest

from viewpulse.session import table_path


def test_pipeline(spark, sf0001):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(table_path(sf0001, "documents"))
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns
        docs = docs.checkpoint()
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.pack_windows(spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == before
