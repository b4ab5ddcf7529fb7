"""Defaults shared by the jobs.  Every job takes these as arguments."""

from __future__ import annotations

from datetime import datetime, timezone

# Topic names used by the collector, the analytics jobs and the store ingest.
PROCESSING_TOPIC = "video_stats_processing"
RAW_TOPIC = "video_stats_raw"

# Internal broker topics skipped by the multi-topic scan.
DEFAULT_EXCLUDED_TOPICS = (
    "local-connect-config",
    "local-connect-offsets",
    "local-connect-status",
    "__consumer_offsets",
)

# Collection names of the stored analytics documents and their index names.
VIDEO_ANALYTICS = "video_analytics"
CHANNEL_ANALYTICS = "channel_analytics"

WINDOW = "1 hour"
WATERMARK_DELAY = "1 hour"
LOOKBACK_HOURS = 24
TOP_K = 10
DISCOVERY_K = 50
KEYWORD_MAX_CHARS = 256

# Default as-of instant for the bundled sample tables: the end of their collection month.
DEFAULT_AS_OF = datetime(2026, 3, 31, 0, 0, 0, tzinfo=timezone.utc)

# Watch URL prefix for built snapshots.
WATCH_URL_PREFIX = "https://www.youtube.com/watch?v="
