"""Distributed numbering, the approximate channel count and the streaming channel job."""

import os
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import GOLDEN, message_rows, write_messages
from viewpulse.operators.ranking import global_row_number
from viewpulse.plans import analytics as A
from viewpulse.plans import dashboard as D
from viewpulse.plans import streams as T


def test_global_row_number_after_a_shuffle(spark):
    # Group results arrive in an order that can change between evaluations.
    df = spark.range(0, 50000).select((F.col("id") % 7919).alias("k"), "id").groupBy("k").agg(F.min("id").alias("m"))
    numbered = global_row_number(df, [F.col("m").desc(), F.col("k")], "position", partitions=5).toPandas()
    assert sorted(numbered.position) == list(range(1, len(numbered) + 1))
    want = numbered.sort_values(["m", "k"], ascending=[False, True]).position.tolist()
    assert want == list(range(1, len(numbered) + 1))


def test_approximate_channel_count_within_bound(spark, tmp_path):
    n = 30000
    # Made-up stored channel windows: n distinct channels, some repeated.
    rows = pd.DataFrame({
        "channel_id": [f"ch{i % n}" for i in range(n + 5000)],
        "channel_title": "T", "avg_engagement": 0.1, "avg_likes": 2.0, "avg_views": 10.0, "video_count": 1,
        "window_start": "2026-03-30T10:00:00Z", "window_end": "2026-03-30T11:00:00Z", "timestamp": "2026-03-30T11:00:00Z",
    })
    d = str(tmp_path)
    spark.createDataFrame(rows).write.parquet(os.path.join(d, "channel_stats.parquet"))
    as_of = datetime(2026, 3, 31, tzinfo=timezone.utc)
    (approx,) = D.approx_overview_kpis(spark, d, as_of=as_of).collect()
    assert abs(approx.total_channels - n) <= 0.05 * n
    assert (approx.total_videos, approx.avg_likes) == (n + 5000, 2)
    (month,) = D.approx_overview_kpis(spark, d, as_of=as_of, hours=720).collect()
    assert month == approx
    few = str(tmp_path / "few")
    spark.createDataFrame(rows[:99]).write.parquet(os.path.join(few, "channel_stats.parquet"))
    assert D.approx_overview_kpis(spark, few, as_of=as_of).first().total_channels == 99


def test_streaming_channel_job_equals_batch(spark, tmp_path):
    d = str(tmp_path / "golden")
    write_messages(spark, message_rows(GOLDEN), d)
    streamed = {r.doc_id: r.asDict() for r in T.stream_channel_hourly(spark, d, str(tmp_path / "out")).collect()}
    batch = {r.doc_id: r.asDict() for r in A.channel_analytics_sink(spark, d).collect()}
    assert streamed.keys() == batch.keys()
    for k in streamed:
        s, b = streamed[k], batch[k]
        s.pop("timestamp"), b.pop("timestamp")
        assert s == pytest.approx(b)
