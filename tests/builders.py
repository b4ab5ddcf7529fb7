"""Small input tables built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from viewpulse.schemas import MESSAGE_DDL

UTC = timezone.utc


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def snapshot(video_id, title, channel_id, channel_title, published, views, likes, comments, collected, **extra):
    """A 21-field snapshot dict as the collector sends it."""
    body = {
        "video_id": video_id, "title": title, "description": "", "url": f"https://www.youtube.com/watch?v={video_id}",
        "channel_info": {"id": channel_id, "title": channel_title, "subscriber_count": 10, "video_count": 2, "view_count": 99},
        "published_at": published, "thumbnails": {}, "category_id": "", "tags": [], "duration_seconds": 60,
        "dimension": "2d", "definition": "hd", "caption": "false", "licensed_content": False, "projection": "rectangular",
        "privacy_status": "public", "license": "youtube", "embeddable": True, "topic_categories": [],
        "statistics": {"view_count": views, "like_count": likes, "comment_count": comments, "favorite_count": 0},
        "timestamp": collected,
    }
    body.update(extra)
    return body


def message_rows(snapshots, topic="video_stats_processing", partition=0, start_offset=0, delay=timedelta(seconds=1)):
    """Envelope rows for snapshot dicts (or raw bytes), broker time just after collection."""
    rows = []
    for i, s in enumerate(snapshots):
        if isinstance(s, (bytes, bytearray)):
            value, at = bytes(s), ts("2024-01-01T00:00:00")
        else:
            value = json.dumps(s).encode()
            t = s.get("timestamp") or "2024-01-01T00:00:00"
            at = datetime.fromisoformat(t.rstrip("Z")).replace(tzinfo=UTC) + delay
        rows.append((topic, partition, start_offset + i, at, value))
    return rows


def write_messages(spark: SparkSession, rows, data_dir: str) -> str:
    os.makedirs(data_dir, exist_ok=True)
    spark.createDataFrame(rows, MESSAGE_DDL).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(data_dir, "snapshot_messages.parquet")
    )
    return data_dir


EARLY = "2024-01-01T00:00:00Z"
LATER = "2024-01-01T06:00:00Z"

# The seven-row golden case: window bounds, a falling counter, zero views, an id
# collision between publish dates and a renamed video.
GOLDEN = [
    snapshot("v1", "Intro", "c1", "Channel One", EARLY, 1000, 100, 0, "2024-01-01T12:00:00"),
    snapshot("v1", "Intro", "c1", "Channel One", EARLY, 1600, 280, 40, "2024-01-01T12:30:00"),
    snapshot("v1", "Intro", "c1", "Channel One", EARLY, 1500, 400, 50, "2024-01-01T12:59:59.999999"),
    snapshot("v1", "Intro", "c1", "Channel One", EARLY, 2000, 450, 50, "2024-01-01T13:00:00"),
    snapshot("v2", "Zero", "c1", "Channel One", LATER, 0, 5, 0, "2024-01-01T12:10:00"),
    snapshot("v3", "Old", "c2", "Channel Two", EARLY, 100, 10, 10, "2024-01-01T12:05:00"),
    snapshot("v3", "New", "c2", "Channel Two", EARLY, 400, 20, 20, "2024-01-01T12:45:00"),
]
