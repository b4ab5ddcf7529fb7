"""Spark schemas of the messages, payloads, snapshots and documents.

Counters are 64-bit everywhere, so values above 2^31 survive.
"""

from __future__ import annotations

from pyspark.sql import types as T

MESSAGE_DDL = "topic string, partition int, offset bigint, timestamp timestamp, value binary"

CHANNEL_INFO_DDL = (
    "struct<id:string,title:string,subscriber_count:bigint,video_count:bigint,view_count:bigint>"
)
STATISTICS_DDL = (
    "struct<view_count:bigint,like_count:bigint,comment_count:bigint,favorite_count:bigint>"
)

# The 21 fields of a snapshot, in message order.  ``timestamp`` is decoded as
# text first and parsed separately, so that only ISO shapes are accepted.
SNAPSHOT_FIELDS = [
    ("video_id", "string"),
    ("title", "string"),
    ("description", "string"),
    ("url", "string"),
    ("channel_info", CHANNEL_INFO_DDL),
    ("published_at", "string"),
    ("thumbnails", "map<string,map<string,string>>"),
    ("category_id", "string"),
    ("tags", "array<string>"),
    ("duration_seconds", "bigint"),
    ("dimension", "string"),
    ("definition", "string"),
    ("caption", "string"),
    ("licensed_content", "boolean"),
    ("projection", "string"),
    ("privacy_status", "string"),
    ("license", "string"),
    ("embeddable", "boolean"),
    ("topic_categories", "array<string>"),
    ("statistics", STATISTICS_DDL),
    ("timestamp", "timestamp"),
]
SNAPSHOT_NAMES = [n for n, _ in SNAPSHOT_FIELDS]

# Text fields are parsed as VARIANT, which tells a JSON string from a number or a boolean.
_WIRE_TYPES = {
    "string": "variant",
    "timestamp": "string",
    CHANNEL_INFO_DDL: CHANNEL_INFO_DDL.replace("string", "variant"),
}


def snapshot_wire_ddl(names) -> str:
    """The schema with which the fields ``names`` are parsed from a message."""
    return ", ".join(f"`{n}` {_WIRE_TYPES.get(t, t)}" for n, t in SNAPSHOT_FIELDS if n in names)


# The snapshot fields from which the flat columns are taken.
FLAT_SOURCE_FIELDS = ["video_id", "title", "channel_info", "published_at", "statistics", "timestamp"]

FLAT_COLUMNS = [
    "video_id",
    "title",
    "channel_id",
    "channel_title",
    "publish_date",
    "view_count",
    "like_count",
    "comment_count",
    "event_timestamp",
]

VIDEO_DOC_FIELDS = [
    ("video_id", "string"),
    ("title", "string"),
    ("channel_id", "string"),
    ("channel_title", "string"),
    ("publish_date", "string"),
    ("views_growth_rate", "double"),
    ("likes_growth_rate", "double"),
    ("comments_growth_rate", "double"),
    ("total_views", "bigint"),
    ("total_likes", "bigint"),
    ("total_comments", "bigint"),
    ("engagement_rate", "double"),
    ("views_per_hour", "double"),
    ("likes_per_hour", "double"),
    ("comments_per_hour", "double"),
    ("window_start", "string"),
    ("window_end", "string"),
    ("timestamp", "string"),
]

CHANNEL_DOC_FIELDS = [
    ("channel_id", "string"),
    ("channel_title", "string"),
    ("avg_engagement", "double"),
    ("avg_likes", "double"),
    ("avg_views", "double"),
    ("avg_comments", "double"),
    ("video_count", "bigint"),
    ("window_start", "string"),
    ("window_end", "string"),
    ("timestamp", "string"),
    ("publish_date", "string"),
]

# Time fields rewritten to whole seconds before documents are indexed.
DOCUMENT_TIME_FIELDS = ["timestamp", "window_start", "window_end", "publish_date"]

# Landed API responses; every part except the id and fetch time is optional.
VIDEO_PAYLOAD_DDL = (
    "id string, fetched_at timestamp, "
    "snippet struct<channelId:string, channelTitle:string, title:string, description:string, publishedAt:string, "
    "thumbnails:map<string,map<string,string>>, categoryId:string, tags:array<string>>, "
    "contentDetails struct<duration:string, dimension:string, definition:string, caption:string, "
    "licensedContent:boolean, projection:string>, "
    "statistics struct<viewCount:string, likeCount:string, commentCount:string, favoriteCount:string>, "
    "topicDetails struct<topicCategories:array<string>>, "
    "status struct<privacyStatus:string, license:string, embeddable:boolean>"
)
CHANNEL_PAYLOAD_DDL = (
    "id string, fetched_at timestamp, statistics struct<subscriberCount:string, videoCount:string, viewCount:string>"
)

VIDEO_STATS_DDL = (
    "video_id string, title string, channel_id string, channel_title string, publish_date string, "
    "view_count bigint, like_count bigint, timestamp string"
)
CHANNEL_STATS_DDL = (
    "channel_id string, channel_title string, avg_engagement double, avg_likes double, "
    "avg_views double, video_count bigint, window_start string, window_end string, timestamp string"
)


def ddl_schema(ddl: str) -> T.StructType:
    """Parse a DDL column list into a StructType."""
    return T._parse_datatype_string(ddl)
