"""Streaming behaviour: late data against the watermark, and restarts from checkpoints."""

import os
import time

from pyspark.sql import functions as F

from tests.builders import message_rows, snapshot
from viewpulse.operators import metrics as m
from viewpulse.plans import streams
from viewpulse.schemas import MESSAGE_DDL
from viewpulse.sources.messages import stream_messages
from viewpulse.streaming.analytics import watermarked_flat

# One video, one file per trigger: (event times of the batch, emitted (hour, data points), dropped).
LATE_SCRIPT = [
    (["12:10"], [(12, 1)], 0),
    (["13:30"], [(13, 1)], 0),
    (["12:20"], [(12, 2)], 0),
    (["14:30"], [(14, 1)], 0),
    (["12:30"], [(12, 3)], 0),
    (["12:40", "13:05"], [(13, 2)], 1),
]


def test_late_rows_follow_the_previous_watermark(spark, tmp_path):
    src = str(tmp_path / "landed")
    os.makedirs(src)
    emitted = {}

    def capture(batch, batch_id):
        emitted[batch_id] = sorted((r.window_start.hour, r.data_points) for r in batch.collect())

    # Batches follow each other directly, without Spark's extra no-data batch in between,
    # so late rows are filtered by the previous data batch's watermark.
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    stream = stream_messages(spark, src)
    groups = m.video_hourly(watermarked_flat(stream), keep_latest=False)
    q = (
        groups.writeStream.outputMode("update").foreachBatch(capture)
        .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(processingTime="0 seconds").start()
    )
    try:
        offset = 0
        for i, (times, _, _) in enumerate(LATE_SCRIPT):
            snaps = [snapshot("v1", "T", "c1", "C", "2024-01-01T00:00:00Z", 10 + j, 1, 1, f"2024-01-01T{t}:00") for j, t in enumerate(times)]
            rows = message_rows(snaps, start_offset=offset)
            offset += len(rows)
            spark.createDataFrame(rows, MESSAGE_DDL).coalesce(1).write.mode("append").parquet(src)
            q.processAllAvailable()
            time.sleep(0.2)
        data_batches = [p for p in q.recentProgress if p["numInputRows"] > 0]
    finally:
        q.stop()
        spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")
    assert len(data_batches) == len(LATE_SCRIPT)
    for p, (_, want, dropped) in zip(data_batches, LATE_SCRIPT):
        assert emitted[p["batchId"]] == want
        got_dropped = sum(op.get("numRowsDroppedByWatermark", 0) for op in p["stateOperators"])
        assert got_dropped == dropped


def test_messages_are_decoded_once_for_all_streaming_jobs(spark, tmp_path):
    rows = message_rows([snapshot("v1", "T", "c1", "C", "2024-01-01T00:00:00Z", 10, 1, 1, "2024-01-01T12:10:00")])
    broken = (*rows[0][:2], 1, rows[0][3], b"{not json")  # made up for the test
    folder, out = str(tmp_path / "messages"), str(tmp_path / "out")
    spark.createDataFrame([*rows, rows[0], broken, broken], MESSAGE_DDL).write.parquet(folder)
    layout = streams.run_analytics(spark, "", out, messages_path=folder)
    landed = {r.offset: r for r in spark.read.parquet(layout.messages).collect()}
    assert sorted(landed) == [0, 1] and spark.read.parquet(layout.messages).count() == 2
    assert (landed[0].value, landed[0].video_id, landed[0].view_count) == (None, "v1", 10)
    rejects = [(r.offset, bytes(r.value), r.reason) for r in spark.read.parquet(layout.rejects).collect()]
    assert rejects == [(1, broken[4], "json")]
    assert [r.total_views for r in spark.read.parquet(layout.video_analytics).collect()] == [10]


def test_no_python_row_udf_and_pushed_topic_filter(spark, sf001):
    from viewpulse.plans import analytics as A

    plan = A.video_hourly(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "EqualTo(topic,video_stats_processing)" in pushed
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:binary>" in plan


def test_latest_per_key_is_partially_aggregated(spark, sf001):
    from viewpulse.plans import store as S

    plan = S.current_videos(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_stream_history_survives_restarts(spark, sf001, tmp_path):
    from viewpulse.plans import store as S

    landed = str(tmp_path / "landed")
    msgs = spark.read.parquet(f"{sf001}/snapshot_messages.parquet")
    bounds = msgs.agg(F.min("timestamp"), F.max("timestamp")).first()
    step = (bounds[1] - bounds[0]) / 4
    for i in range(4):
        lo, hi = bounds[0] + step * i, bounds[0] + step * (i + 1)
        part = msgs.where((F.col("timestamp") >= lo) & ((F.col("timestamp") < hi) if i < 3 else F.lit(True)))
        part.coalesce(1).write.mode("append").parquet(landed)
    resumed = S.resume_ingest(spark, landed, str(tmp_path / "store"), stops=2)
    once = S.video_history_append(spark, sf001)
    assert resumed.exceptAll(once).count() == 0 and once.exceptAll(resumed).count() == 0
