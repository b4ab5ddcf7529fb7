"""Document preparation, sync, payload snapshots, the as-of join and discovery."""

import json
import os
from datetime import datetime, timezone

import pandas as pd
import pytest
from viewpulse.plans import sync as Y

UTC = timezone.utc


def _video_doc(**over):
    body = {
        "_id": {"$oid": "x"}, "video_id": "v1", "title": "T", "channel_id": "c1", "channel_title": "C",
        "publish_date": "2024-01-01T00:00:00Z", "views_growth_rate": 1.0, "likes_growth_rate": 2.0,
        "comments_growth_rate": 3.0, "total_views": 10, "total_likes": 5, "total_comments": 1,
        "engagement_rate": 0.6, "views_per_hour": 1.0, "likes_per_hour": 2.0, "comments_per_hour": 3.0,
        "window_start": "2024-01-01T12:00:00.25Z", "window_end": "2024-01-01T13:00:00", "timestamp": "2024-01-01T13:00:05Z",
    }
    body.update(over)
    return json.dumps({k: v for k, v in body.items() if v is not ...})


@pytest.fixture(scope="module")
def sync_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("sync"))
    docs = [
        ("k1", "video_analytics", _video_doc(total_views=3.7, region={"code": "AT"}, tags=[1, "b"], note=None)),
        ("k2", "video_analytics", _video_doc(total_views="12", window_start="2024-01-01T14:00:00Z")),
        ("k3", "video_analytics", _video_doc(total_views="3.7")),
        ("k4", "video_analytics", _video_doc(total_views=None)),
        ("k5", "video_analytics", _video_doc(title=None)),
        ("k6", "video_history", json.dumps({"video_id": "v1", "timestamp": "2024-01-01T12:00:00", "statistics": {}})),
        ("k7", "video_analytics", _video_doc(window_start="2024-01-01T15:00:00Z")),
        ("k8", "video_analytics", _video_doc(window_start="2024-01-01T15:00:00Z", timestamp="2024-01-01T16:00:00Z")),
        ("k9", "video_analytics", _video_doc(engagement_rate=True, window_start="2024-01-01T16:00:00Z")),
    ]
    pd.DataFrame(docs, columns=["doc_key", "collection", "body"]).to_parquet(os.path.join(d, "sync_documents.parquet"))
    index = [("v1_2024-01-01T14:00:00Z", "video_analytics", '{"other": "values"}', datetime(2024, 1, 2, tzinfo=UTC))]
    pd.DataFrame(index, columns=["doc_id", "index_name", "body", "indexed_at"]).to_parquet(
        os.path.join(d, "index_documents.parquet"), coerce_timestamps="us"
    )
    return d


def test_prepare_coerces_and_rejects(spark, sync_dir):
    rows = {r.doc_key: r for r in Y.prepare_video_docs(spark, sync_dir).collect()}
    assert rows["k1"].valid and rows["k1"].total_views == 3
    assert rows["k1"].window_start == "2024-01-01T12:00:00Z" and rows["k1"].window_end == "2024-01-01T13:00:00Z"
    assert rows["k2"].valid and rows["k2"].total_views == 12
    assert (rows["k3"].valid, rows["k3"].reason, rows["k3"].video_id) == (False, "total_views", None)
    assert (rows["k4"].valid, rows["k4"].reason) == (False, "total_views")
    assert (rows["k5"].valid, rows["k5"].reason) == (False, "title")
    assert (rows["k9"].valid, rows["k9"].reason) == (False, "engagement_rate")
    assert "k6" not in rows
    history = Y.prepare_video_docs(spark, sync_dir, collection="video_history").collect()
    assert [r.valid for r in history] == [False]


def test_sync_inserts_once_per_id_and_never_overwrites(spark, sync_dir, tmp_path):
    out = str(tmp_path / "index")
    inserted = {(r.index_name, r.doc_id): r.doc_key for r in Y.sync_missing(spark, sync_dir, out).collect()}
    assert ("video_analytics", "v1_2024-01-01T14:00:00Z") not in inserted
    assert inserted[("video_analytics", "v1_2024-01-01T15:00:00Z")] == "k8"
    assert inserted[("video_analytics", "v1_2024-01-01T12:00:00Z")] == "k1"
    bodies = {r.doc_key: json.loads(r.body) for r in spark.read.parquet(out).collect()}
    assert bodies["k1"] == json.loads(_video_doc(
        _id=..., total_views=3, region={"code": "AT"}, tags=[1, "b"], note=None,
        window_start="2024-01-01T12:00:00Z", window_end="2024-01-01T13:00:00Z",
    ))
    assert "_id" not in bodies["k8"] and len(bodies["k8"]) == 18
    counts = {r.index_name: r for r in Y.sync_counts(spark, sync_dir, out).collect()}
    assert counts["video_analytics"].missing == 0 and counts["video_analytics"].inserted == 0
    assert counts["channel_analytics"].source_rows == 0
    assert counts["video_analytics"].target_before == 1 + len(inserted)


@pytest.fixture(scope="module")
def payload_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("payloads"))

    def t(s):
        return datetime.fromisoformat(s).replace(tzinfo=UTC)

    def video(id_, fetched, title="A title", channel="c1", stats=("10", "2", "1", "0"), duration="PT1M"):
        return {
            "id": id_, "fetched_at": t(fetched),
            "snippet": {"channelId": channel, "channelTitle": "Chan", "title": title, "description": None,
                        "publishedAt": "2024-01-01T00:00:00Z", "thumbnails": None, "categoryId": None, "tags": None},
            "contentDetails": {"duration": duration, "dimension": None, "definition": None, "caption": None,
                               "licensedContent": None, "projection": None},
            "statistics": None if stats is None else dict(zip(["viewCount", "likeCount", "commentCount", "favoriteCount"], stats)),
            "topicDetails": None, "status": None,
        }

    videos = [
        video("a", "2024-01-01T10:00:00"), video("a", "2024-01-01T12:30:00"), video("b", "2024-01-01T09:00:00"),
        video("c", "2024-01-01T12:00:00", stats=None), video("d", "2024-01-01T12:00:00", title=None),
        video("e", "2024-01-01T12:00:00", channel="unknown"), video("f", "2024-01-01T12:00:00", stats=("N/A", "1", "1", "1")),
        video("g", "2024-01-03T00:00:00"), video("h", "2024-01-01T11:00:00", duration="P1Y"),
        video("i", "2024-01-01T12:00:00", channel=None),
    ]
    channels = [
        {"id": "c1", "fetched_at": t("2024-01-01T09:30:00"), "statistics": {"subscriberCount": "100", "videoCount": "1", "viewCount": "5"}},
        {"id": "c1", "fetched_at": t("2024-01-01T12:00:00"), "statistics": {"subscriberCount": "200", "videoCount": "2", "viewCount": "6"}},
        {"id": "c1", "fetched_at": t("2024-01-01T12:00:00"), "statistics": {"subscriberCount": "300", "videoCount": "2", "viewCount": "6"}},
        {"id": "c1", "fetched_at": t("2024-01-02T12:00:00"), "statistics": None},
    ]
    vp = spark.createDataFrame(pd.DataFrame(videos), schema=spark.read.parquet(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "video_payloads.parquet")).schema)
    cp = spark.createDataFrame(pd.DataFrame(channels), schema=spark.read.parquet(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "channel_payloads.parquet")).schema)
    vp.write.parquet(os.path.join(d, "video_payloads.parquet"))
    cp.write.parquet(os.path.join(d, "channel_payloads.parquet"))
    return d


def _brute_force_asof(videos: pd.DataFrame, channels: pd.DataFrame) -> dict:
    """For each video fetch, scan every channel fetch: latest at or before, ties by greatest texts."""
    out = {}
    for v in videos.itertuples():
        best = None
        for c in channels.itertuples():
            if c.id != v.channel_id or c.fetched_at > v.fetched_at:
                continue
            st = c.statistics or {}
            key = (c.fetched_at, tuple("" if st.get(k) is None else st.get(k) for k in ("subscriberCount", "videoCount", "viewCount")))
            if best is None or key > best[0]:
                best = (key, c)
        if v.channel_id is None or best is None or best[1].statistics is None:
            out[(v.id, v.fetched_at)] = (0, 0, 0)
        else:
            st = best[1].statistics
            out[(v.id, v.fetched_at)] = tuple(0 if st.get(k) is None else int(st[k]) for k in ("subscriberCount", "videoCount", "viewCount"))
    return out
