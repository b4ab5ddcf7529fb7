"""Jobs run twice or in many triggers keep every row; odd JSON and durations stay rows of their own."""

import json
import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import GOLDEN, message_rows, snapshot, ts, write_messages
from viewpulse.functions.durations import duration_seconds, duration_valid
from viewpulse.operators.decode import decode_snapshots, decode_tolerant
from viewpulse.operators.prepare import prepare_documents
from viewpulse.operators.sync import target_ids
from viewpulse.plans import analytics, store, streams
from viewpulse.schemas import CHANNEL_DOC_FIELDS, MESSAGE_DDL
from viewpulse.session import use_utc
from viewpulse.sinks.analytics import compact_analytics, read_video_analytics

EARLY = "2024-01-01T00:00:00Z"


def views(video: str, count: int, at: str) -> dict:
    return snapshot(video, video.upper(), "c1", "One", EARLY, count, 1, 1, at)


def lagging_files(spark, folder: str, topic: str) -> str:
    """One message file per trigger; partition 1 arrives with broker times of hours before."""
    ahead = message_rows([views("v1", 10 * i, f"2024-01-01T{12 + i}:00:00") for i in range(3)], topic=topic)
    behind = message_rows([views("v2", 5 * i, f"2024-01-01T0{i + 1}:00:00") for i in range(2)], topic=topic, partition=1)
    for i, row in enumerate([ahead[0], ahead[1], behind[0], ahead[2], behind[1], behind[1]]):
        known = set(os.listdir(folder)) if os.path.isdir(folder) else set()
        spark.createDataFrame([row], MESSAGE_DDL).coalesce(1).write.mode("append").parquet(folder)
        for name in set(os.listdir(folder)) - known:
            os.utime(os.path.join(folder, name), (10**9 + i, 10**9 + i))  # the replay goes by file times
    return folder


def test_ingest_keeps_messages_of_a_lagging_partition(spark, tmp_path):
    folder = lagging_files(spark, str(tmp_path / "messages"), "video_stats_raw")
    out = str(tmp_path / "out")
    videos = store.ingest_fanout(spark, str(tmp_path), out, messages_path=folder, max_files_per_trigger=1)
    assert {r.video_id for r in videos.collect()} == {"v1", "v2"}
    history = store.store.read_history(spark, f"{out}/video_history")
    assert sorted((r.video_id, r.statistics.view_count) for r in history.collect()) == [("v1", 0), ("v1", 10), ("v1", 20), ("v2", 0), ("v2", 5)]


def test_source_stream_keeps_messages_of_a_lagging_partition(spark, tmp_path):
    folder = lagging_files(spark, str(tmp_path / "messages"), "video_stats_processing")
    layout = streams.run_analytics(spark, str(tmp_path), str(tmp_path / "out"), messages_path=folder, max_files_per_trigger=1)
    assert spark.read.parquet(layout.messages).count() == 5


@pytest.mark.parametrize(
    ("job", "topic"),
    [
        (store.videos_upsert, "video_stats_raw"), (store.channels_upsert, "video_stats_raw"), (store.video_history_append, "video_stats_raw"),
        (analytics.video_analytics_sink, "video_stats_processing"), (analytics.channel_analytics_sink, "video_stats_processing"),
    ],
)
def test_second_write_keeps_the_first(spark, tmp_path, job, topic):
    table = str(tmp_path / "table")
    days = []
    for i in (1, 2):
        rows = message_rows([snapshot(f"v{i}", "T", f"c{i}", "C", EARLY, 5, 1, 1, f"2024-01-0{i}T12:00:00")], topic=topic, start_offset=i)
        days.append(write_messages(spark, rows, str(tmp_path / f"day{i}")))
    first = job(spark, days[0], table_dir=table).collect()
    both = sorted(map(str, job(spark, days[1], table_dir=table).collect()))
    assert len(first) == 1 and len(both) == 2 and str(first[0]) in both
    assert sorted(map(str, job(spark, days[1], table_dir=table).collect())) == both


def test_compaction_of_two_batches(spark, tmp_path):
    table, half = str(tmp_path / "table"), len(GOLDEN) // 2
    for i, part in enumerate((GOLDEN[:half], GOLDEN[half:])):
        analytics.video_analytics_sink(spark, write_messages(spark, message_rows(part, start_offset=10 * i), str(tmp_path / str(i))), table_dir=table)
    rows = sorted(map(str, read_video_analytics(spark, table).collect()))
    assert len(spark.read.parquet(table).select("batch_id").distinct().collect()) == 2
    assert sorted(map(str, read_video_analytics(spark, compact_analytics(spark, table, str(tmp_path / "new"))).collect())) == rows


def test_odd_json_messages(spark):
    use_utc(spark)
    good = views("v1", 3, "2024-01-01T12:00:00")
    texts = ["\n\t" + json.dumps(good), '{"video_id": "a", "video_id": "b"}', json.dumps(good | {"title": 5, "license": True}), json.dumps(good) + " x"]
    rows = [("t", 0, i, ts("2024-01-01T12:00:00") + timedelta(seconds=i), text.encode()) for i, text in enumerate(texts)]
    messages = spark.createDataFrame(rows, MESSAGE_DDL)
    assert [r.valid for r in decode_tolerant(messages).orderBy("offset").collect()] == [True, True, True, False]
    found = decode_snapshots(messages).orderBy("offset").collect()
    assert [(r.offset, r.video_id, r.title, r.license) for r in found] == [(0, "v1", "V1", "youtube"), (1, "b", None, None), (2, "v1", None, None)]
    assert found[0].channel_info.title == "One" and found[2].statistics.view_count == 3


def test_document_bodies_and_ids(spark):
    use_utc(spark)
    body = {name: "2024-01-01T00:00:00Z" if kind == "string" else 1 for name, kind in CHANNEL_DOC_FIELDS}
    texts = [json.dumps(body), json.dumps(body | {"video_id": "v9"}), json.dumps(body) + " trailing"]
    docs = spark.createDataFrame([(str(i), text) for i, text in enumerate(texts)], "doc_key string, body string")
    prepared = prepare_documents(docs, CHANNEL_DOC_FIELDS, with_entity=True)
    assert {r.doc_key: r.valid for r in prepared.collect()} == {"0": True, "1": True, "2": False}
    ids = {r.doc_key: r.doc_id for r in target_ids(prepared).collect()}
    assert ids["1"] == "v9_" + ids["0"].rpartition("_")[2]


def test_oversized_durations_are_invalid_rows(spark):
    use_utc(spark)
    texts = ["PT1M", "P99999999999999999W", "PT99999999999999999999S", None]
    rows = spark.createDataFrame([(t,) for t in texts], "d string").select(duration_valid(F.col("d")), duration_seconds(F.col("d"))).collect()
    assert [tuple(r) for r in rows] == [(True, 60), (False, None), (False, None), (True, 0)]
