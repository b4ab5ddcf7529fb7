"""Collection: landed API payloads into snapshots, the worklist and published messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.config import PROCESSING_TOPIC, RAW_TOPIC, WATCH_URL_PREFIX
from viewpulse.functions.durations import duration_seconds, duration_valid
from viewpulse.functions.numbers import counter_or_zero, integer_text
from viewpulse.schemas import SNAPSHOT_NAMES

CHANNEL_COUNTERS = [("subscriber_count", "subscriberCount"), ("video_count", "videoCount"), ("view_count", "viewCount")]


def video_durations(payloads: DataFrame) -> DataFrame:
    """id, fetched_at, duration text, whole seconds and validity per payload row."""
    d = F.col("contentDetails.duration")
    return payloads.select(
        "id", "fetched_at", d.alias("duration"), duration_seconds(d).alias("duration_seconds"),
        duration_valid(d).alias("valid"),
    )


def lookup_videos(tracked: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each tracked row paired with every fetch of its exact id; unknown ids yield nothing."""
    fetched = payloads.select(F.col("id").alias("video_id"), "fetched_at", F.col("snippet.title").alias("title"))
    return tracked.select("video_id", "requested_at").join(fetched, "video_id", "inner").select(
        "video_id", "requested_at", "fetched_at", "title"
    )


def _channel_counter(text: Column) -> Column:
    """Null or absent gives 0; sign-and-digits text its value; other text null."""
    return F.when(text.isNull(), F.lit(0).cast("bigint")).otherwise(integer_text(text))


def attach_channel_counters(payloads: DataFrame, channels: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Each payload row plus the counters of the channel payload current at its fetch (an as-of join).

    The match is the channel payload with the same id and the latest ``fetched_at`` at or
    before the video's, ties to the greatest counter texts.  Rows are split by channel and
    time ``bucket``: inside a bucket a running ``last`` over time order finds the match;
    the payload current at a bucket's start comes from a per-channel scan over bucket keys,
    whose length is bounded by the time span, not by the data.  A channel holding most
    rows is thus spread over its buckets instead of one task, and no pairs are formed.
    Adds ``subscriber_count``, ``video_count`` and ``channel_view_count``: null or absent
    counters, null statistics and unknown channels give 0; non-numeric text gives null.
    """
    payload_cols = payloads.columns
    pstruct = F.struct(*[F.col(c) for c in payload_cols])
    stats = F.struct(
        *[F.col(f"statistics.{src}").alias(src) for _, src in CHANNEL_COUNTERS],
        F.col("statistics").isNull().alias("_no_stats"),
    )
    chans = channels.select(F.col("id").alias("_cid"), "fetched_at", stats.alias("_p"))
    p_type = chans.schema["_p"].dataType
    v_type = payloads.select(pstruct.alias("_v")).schema["_v"].dataType
    tie = [F.col(f"_p.{src}") for _, src in CHANNEL_COUNTERS]

    def bucket_of(ts: Column) -> Column:
        return F.window(ts, bucket).start

    vb = payloads.select(
        F.col("snippet.channelId").alias("_cid"), bucket_of(F.col("fetched_at")).alias("_b"), "fetched_at",
        pstruct.alias("_v"),
    )
    unknown = vb.where(F.col("_cid").isNull() | F.col("fetched_at").isNull()).select("_v", F.lit(None).cast(p_type).alias("_p"))
    vb = vb.where(F.col("_cid").isNotNull() & F.col("fetched_at").isNotNull())
    cb = chans.where(F.col("_cid").isNotNull() & F.col("fetched_at").isNotNull()).withColumn("_b", bucket_of(F.col("fetched_at")))

    # Latest payload of each (channel, bucket), then the one current before each bucket starts.
    last_in_bucket = cb.groupBy("_cid", "_b").agg(F.max_by(F.col("_p"), F.struct(F.col("fetched_at"), *tie)).alias("_last"))
    keys = vb.select("_cid", "_b").unionByName(last_in_bucket.select("_cid", "_b")).distinct()
    per_channel = Window.partitionBy("_cid").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = keys.join(last_in_bucket, ["_cid", "_b"], "left").select(
        "_cid", "_b", F.last("_last", ignorenulls=True).over(per_channel).alias("_carry")
    )

    # Inside a bucket: channel rows sort before video rows at equal time, greatest texts last.
    union = vb.select(
        "_cid", "_b", "fetched_at", F.lit(1).alias("_side"), F.lit(None).cast(p_type).alias("_p"),
        *[F.lit(None).cast("string").alias(f"_t{i}") for i in range(3)], "_v",
    ).unionByName(
        cb.select(
            "_cid", "_b", "fetched_at", F.lit(0).alias("_side"), "_p",
            *[F.col(f"_p.{src}").alias(f"_t{i}") for i, (_, src) in enumerate(CHANNEL_COUNTERS)],
            F.lit(None).cast(v_type).alias("_v"),
        )
    )
    in_bucket = Window.partitionBy("_cid", "_b").orderBy("fetched_at", "_side", "_t0", "_t1", "_t2").rowsBetween(
        Window.unboundedPreceding, 0
    )
    matched = (
        union.withColumn("_m", F.last("_p", ignorenulls=True).over(in_bucket))
        .where(F.col("_side") == 1)
        .join(carry, ["_cid", "_b"], "left")
        .select("_v", F.coalesce(F.col("_m"), F.col("_carry")).alias("_p"))
    )
    out = matched.unionByName(unknown)
    names = {"subscriber_count": "subscriber_count", "video_count": "video_count", "view_count": "channel_view_count"}
    counters = [
        F.when(F.col("_p").isNull() | F.col("_p._no_stats"), F.lit(0).cast("bigint"))
        .otherwise(_channel_counter(F.col(f"_p.{src}")))
        .alias(names[name])
        for name, src in CHANNEL_COUNTERS
    ]
    return out.select("_v.*", *counters)


def enrich_with_channel(payloads: DataFrame, channels: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """id, fetched_at, channel id and title (from the video payload) and the current channel counters."""
    names = F.struct("snippet.channelId", "snippet.channelTitle").alias("snippet")
    return attach_channel_counters(payloads.select("id", "fetched_at", names), channels, bucket).select(
        "id", "fetched_at", F.col("snippet.channelId").alias("channel_id"),
        F.col("snippet.channelTitle").alias("channel_title"), "subscriber_count", "video_count",
        F.col("channel_view_count").alias("view_count"),
    )


def build_snapshots(enriched: DataFrame) -> DataFrame:
    """Snapshots of payload rows carrying channel counters, plus ``reject_reason`` (null when built).

    ``enriched`` comes from :func:`attach_channel_counters`.  A row is rejected when a
    mandatory snippet field is null, its duration is invalid or a video or channel counter
    is not numeric text.
    """
    sn, cd, st, stat = F.col("snippet"), F.col("contentDetails"), F.col("status"), F.col("statistics")
    counters = {}
    checks = []
    for name, src in (("view_count", "viewCount"), ("like_count", "likeCount"), ("comment_count", "commentCount"), ("favorite_count", "favoriteCount")):
        value, ok = counter_or_zero(F.col(f"statistics.{src}"))
        counters[name] = F.when(stat.isNull(), F.lit(0).cast("bigint")).otherwise(value)
        checks.append((f"statistics.{src}", stat.isNull() | ok))
    required = [
        ("snippet.channelId", sn.getField("channelId").isNotNull()),
        ("snippet.channelTitle", sn.getField("channelTitle").isNotNull()),
        ("snippet.title", sn.getField("title").isNotNull()),
        ("snippet.publishedAt", sn.getField("publishedAt").isNotNull()),
        ("contentDetails.duration", duration_valid(cd.getField("duration"))),
        *checks,
        *[(f"channel.{c}", F.col(c).isNotNull()) for c in ("subscriber_count", "video_count", "channel_view_count")],
    ]
    reason = F.coalesce(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in required])

    def text(c: Column) -> Column:
        return F.coalesce(c, F.lit(""))

    snapshot = [
        F.col("id").alias("video_id"),
        sn.getField("title").alias("title"),
        text(sn.getField("description")).alias("description"),
        F.concat(F.lit(WATCH_URL_PREFIX), F.col("id")).alias("url"),
        F.struct(
            sn.getField("channelId").alias("id"),
            sn.getField("channelTitle").alias("title"),
            F.col("subscriber_count").alias("subscriber_count"),
            F.col("video_count").alias("video_count"),
            F.col("channel_view_count").alias("view_count"),
        ).alias("channel_info"),
        sn.getField("publishedAt").alias("published_at"),
        F.coalesce(sn.getField("thumbnails"), F.create_map().cast("map<string,map<string,string>>")).alias("thumbnails"),
        text(sn.getField("categoryId")).alias("category_id"),
        F.coalesce(sn.getField("tags"), F.array().cast("array<string>")).alias("tags"),
        duration_seconds(cd.getField("duration")).alias("duration_seconds"),
        text(cd.getField("dimension")).alias("dimension"),
        text(cd.getField("definition")).alias("definition"),
        text(cd.getField("caption")).alias("caption"),
        F.coalesce(cd.getField("licensedContent"), F.lit(False)).alias("licensed_content"),
        text(cd.getField("projection")).alias("projection"),
        text(st.getField("privacyStatus")).alias("privacy_status"),
        text(st.getField("license")).alias("license"),
        F.coalesce(st.getField("embeddable"), F.lit(True)).alias("embeddable"),
        F.coalesce(F.col("topicDetails.topicCategories"), F.array().cast("array<string>")).alias("topic_categories"),
        F.struct(*[v.alias(k) for k, v in counters.items()]).alias("statistics"),
        F.col("fetched_at").alias("timestamp"),
    ]
    return enriched.select(*snapshot, reason.alias("reject_reason"))


def naive_iso(ts: Column) -> Column:
    """A timestamp as naive ISO text in UTC, the fraction omitted when zero (like Python's isoformat)."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.when(F.unix_micros(ts) % 1_000_000 == 0, whole).otherwise(frac)


def snapshot_json(snapshots: DataFrame) -> Column:
    """UTF-8 JSON text of one snapshot object with its 21 fields (names given explicitly)."""
    pairs = []
    for n in SNAPSHOT_NAMES:
        pairs += [F.lit(n), naive_iso(F.col("timestamp")) if n == "timestamp" else F.col(n)]
    return F.to_json(F.named_struct(*pairs))


def publish_snapshots(snapshots: DataFrame, topics: tuple[str, ...] = (RAW_TOPIC, PROCESSING_TOPIC)) -> DataFrame:
    """One message per (snapshot, topic): topic, video_id, timestamp and JSON value."""
    encoded = snapshots.select("video_id", "timestamp", snapshot_json(snapshots).alias("value"))
    return encoded.select(
        F.explode(F.array(*[F.lit(t) for t in topics])).alias("topic"), "video_id", "timestamp", "value"
    )


def worklist(tracked: DataFrame | None, hits: DataFrame | None) -> DataFrame:
    """Tracked ids (source 'tracked') plus discovery hits (source 'search'), duplicates kept."""
    if tracked is None and hits is None:
        raise ValueError("the worklist needs tracked ids, search hits or both")
    parts = []
    if tracked is not None:
        parts.append(tracked.select("video_id", F.lit("tracked").alias("source"), F.lit(None).cast("string").alias("phrase")))
    if hits is not None:
        parts.append(hits.select("video_id", F.lit("search").alias("source"), F.col("phrase").cast("string")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
