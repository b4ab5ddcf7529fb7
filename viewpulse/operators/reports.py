"""Dashboard reports over the stored stats collections and the flat snapshots.

Look-backs compare parsed timestamps, both ends inclusive.  Top-k reports sort with
a total order (ties broken by title) and keep only ``k`` rows per task before the
final merge.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.config import KEYWORD_MAX_CHARS, LOOKBACK_HOURS, TOP_K
from viewpulse.functions.text import title_keyword
from viewpulse.functions.timestamps import parse_stored_time
from viewpulse.operators.ranking import global_row_number, rank_top

STORED_TS = "ts"


def _ts_lit(t: datetime | str) -> Column:
    return F.lit(t).cast("timestamp")


MIN_LOOKBACK_HOURS, MAX_LOOKBACK_HOURS = 1, 72


def check_lookback_hours(hours: float) -> float:
    """The dashboard offers look-backs of 1 to 72 hours."""
    if not MIN_LOOKBACK_HOURS <= hours <= MAX_LOOKBACK_HOURS:
        raise ValueError(f"hours must be between {MIN_LOOKBACK_HOURS} and {MAX_LOOKBACK_HOURS}, got {hours}")
    return hours


def recent(rows: DataFrame, as_of: datetime, hours: float) -> DataFrame:
    """Stats rows with ``ts`` in ``[as_of - hours, as_of]``.

    Parsed times can't reach the scan, so whole dates bound the stored text too.  They leave
    two days of slack at both ends, more than any offset from UTC.
    """
    since = as_of - timedelta(hours=hours)
    near = F.col("timestamp").between((since - timedelta(days=2)).date().isoformat(), (as_of + timedelta(days=3)).date().isoformat())
    return with_stored_ts(rows.where(near)).where(F.col(STORED_TS).between(_ts_lit(since), _ts_lit(as_of)))


def with_stored_ts(rows: DataFrame) -> DataFrame:
    """Add ``ts``, the stored ``timestamp`` text parsed as ISO-8601 (null when it is not)."""
    return rows.withColumn(STORED_TS, parse_stored_time(F.col("timestamp")))


def channel_stats_lookback(valid_channel_stats: DataFrame, as_of: datetime, hours: float = LOOKBACK_HOURS) -> DataFrame:
    """Channel stats rows with ``ts`` in ``[as_of - hours, as_of]``."""
    return recent(valid_channel_stats, as_of, check_lookback_hours(hours))


def video_stats_lookback(
    valid_video_stats: DataFrame, channel_id: str, as_of: datetime, hours: float = LOOKBACK_HOURS
) -> DataFrame:
    """One channel's video stats rows with ``ts`` in ``[as_of - hours, as_of]``."""
    return recent(valid_video_stats.where(F.col("channel_id") == F.lit(channel_id)), as_of, check_lookback_hours(hours))


def engagement_series(lookback: DataFrame) -> DataFrame:
    """(channel_title, ts, avg_engagement) per look-back row, by title then time."""
    return (
        lookback.where(F.col("channel_title").isNotNull())
        .select("channel_title", STORED_TS, "avg_engagement")
        .orderBy("channel_title", STORED_TS)
    )


def video_metric_series(video_lookback: DataFrame) -> DataFrame:
    """Views and likes over time for one channel, its videos interleaved."""
    return video_lookback.select(STORED_TS, "video_id", "title", "view_count", "like_count").orderBy(STORED_TS)


def video_details(video_lookback: DataFrame) -> DataFrame:
    """Title, views, likes and stored time text of one channel's recent rows."""
    return video_lookback.orderBy(STORED_TS).select("title", "view_count", "like_count", "timestamp")


def channel_titles(lookback: DataFrame) -> DataFrame:
    """Distinct titles with their first time and 1-based position by first appearance."""
    firsts = lookback.where(F.col("channel_title").isNotNull()).groupBy("channel_title").agg(
        F.min(STORED_TS).alias("first_ts")
    )
    return global_row_number(firsts, [F.col("first_ts").asc(), F.col("channel_title").asc()], "position").select(
        "channel_title", "first_ts", "position"
    )


def overview_kpis(lookback: DataFrame, *, approximate: bool = False) -> DataFrame:
    """Distinct channels, summed video count, mean engagement, mean likes; no row when empty."""
    channels = F.hll_sketch_estimate(F.hll_sketch_agg("channel_id")) if approximate else F.count_distinct("channel_id")
    return (
        lookback.agg(
            F.count(F.lit(1)).alias("_rows"),
            channels.cast("bigint").alias("total_channels"),
            F.coalesce(F.sum("video_count"), F.lit(0)).cast("bigint").alias("total_videos"),
            F.coalesce(F.avg("avg_engagement"), F.lit(0.0)).alias("avg_engagement"),
            F.coalesce(F.avg("avg_likes").cast("bigint"), F.lit(0)).cast("bigint").alias("avg_likes"),
        )
        .where(F.col("_rows") > 0)
        .drop("_rows")
    )


def top_channels(lookback: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` titles by mean engagement (rounded to 6 places, nulls last), ties by title."""
    grouped = lookback.where(F.col("channel_title").isNotNull()).groupBy("channel_title").agg(
        F.avg("avg_engagement").alias("avg_engagement"),
        F.avg("avg_likes").alias("avg_likes"),
        F.avg("avg_views").alias("avg_views"),
        F.sum("video_count").cast("bigint").alias("total_videos"),
    )
    order = [F.round("avg_engagement", 6).desc_nulls_last(), F.col("channel_title").asc()]
    return rank_top(grouped, order, k).select(
        "rank", "channel_title", "avg_engagement", "avg_likes", "avg_views", "total_videos"
    )


def kpi_labels(kpis: DataFrame, top: DataFrame) -> DataFrame:
    """Display labels: engagement as a two-decimal percent, likes with thousands separators."""

    def percent(c: Column) -> Column:
        # format_number rounds the exact double half-even; its grouping commas are removed.
        return F.when(c.isNotNull(), F.concat(F.regexp_replace(F.format_number(c * 100, 2), ",", ""), F.lit("%")))

    head = kpis.select(
        F.lit("kpi").alias("kind"),
        F.lit(None).cast("int").alias("rank"),
        percent(F.col("avg_engagement")).alias("engagement_label"),
        F.format_number(F.col("avg_likes"), 0).alias("likes_label"),
    )
    bars = top.select(
        F.lit("top").alias("kind"),
        F.col("rank").cast("int").alias("rank"),
        percent(F.col("avg_engagement")).alias("engagement_label"),
        F.lit(None).cast("string").alias("likes_label"),
    )
    return head.unionByName(bars)


def channel_engagement(valid_channel_stats: DataFrame) -> DataFrame:
    """Per (channel_id, channel_title): unweighted means, total count, first and last window."""
    return valid_channel_stats.groupBy("channel_id", "channel_title").agg(
        F.avg("avg_engagement").alias("overall_engagement"),
        F.avg("avg_likes").alias("overall_likes"),
        F.avg("avg_views").alias("overall_views"),
        F.sum("video_count").cast("bigint").alias("total_videos"),
        F.min("window_start").alias("first_seen"),
        F.max("window_end").alias("last_seen"),
    )


def video_trends(valid_video_stats: DataFrame) -> DataFrame:
    """Per video group: mean and growth of views and likes, row count and tracking span."""
    rows = with_stored_ts(valid_video_stats)
    return rows.groupBy("video_id", "title", "channel_id", "channel_title", "publish_date").agg(
        F.avg("view_count").alias("avg_views"),
        F.avg("like_count").alias("avg_likes"),
        F.try_subtract(F.max("view_count"), F.min("view_count")).alias("view_growth"),
        F.try_subtract(F.max("like_count"), F.min("like_count")).alias("like_growth"),
        F.count(F.lit(1)).alias("data_points"),
        F.min(STORED_TS).alias("first_tracked"),
        F.max(STORED_TS).alias("last_tracked"),
    )


def engagement_histogram(flat: DataFrame, as_of: datetime, start: datetime | None = None, interval: str = "1 hour") -> DataFrame:
    """Rows and mean engagement per epoch-aligned bucket of ``interval`` within ``[start, as_of]``."""
    lo = _ts_lit(start if start is not None else as_of - timedelta(days=365))
    hi = _ts_lit(as_of)
    rows = flat.where(F.col("event_timestamp").between(lo, hi))
    return (
        rows.groupBy(F.window("event_timestamp", interval).start.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("engagement_ratio").alias("avg_engagement"))
    )


def top_videos(flat: DataFrame, k: int = TOP_K, max_chars: int = KEYWORD_MAX_CHARS) -> DataFrame:
    """Top ``k`` title keywords by their greatest view count, ties by title."""
    keyed = flat.select(title_keyword(F.col("title"), max_chars).alias("title"), "view_count").where(
        F.col("title").isNotNull() & F.col("view_count").isNotNull()
    )
    grouped = keyed.groupBy("title").agg(F.max("view_count").alias("max_views"))
    return rank_top(grouped, [F.col("max_views").desc(), F.col("title").asc()], k).select("rank", "title", "max_views")


def trending_videos(video_rows: DataFrame, as_of: datetime, hours: float = LOOKBACK_HOURS, k: int = TOP_K) -> DataFrame:
    """Top ``k`` videos by summed hourly view growth over windows inside ``[as_of - hours, as_of]``.

    Groups of one video (renames, several channels) are summed per video_id; the title
    and channel title shown are those of the video's newest window.  Ties by video_id.
    """
    lo, hi = _ts_lit(as_of - timedelta(hours=hours)), _ts_lit(as_of)
    inside = video_rows.where((F.col("window_start") >= lo) & (F.col("window_end") <= hi) & F.col("video_id").isNotNull())
    per_video = inside.groupBy("video_id").agg(
        F.sum("views_growth").alias("views_growth"),
        F.sum("likes_growth").alias("likes_growth"),
        F.sum("comments_growth").alias("comments_growth"),
        F.count(F.lit(1)).alias("windows"),
        F.max_by(F.struct("title", "channel_title"), F.struct("window_start", "title", "channel_title")).alias("_names"),
    )
    order = [F.col("views_growth").desc_nulls_last(), F.col("video_id").asc()]
    return rank_top(per_video, order, k).select(
        "rank", "video_id", F.col("_names.title").alias("title"), F.col("_names.channel_title").alias("channel_title"),
        "views_growth", "likes_growth", "comments_growth", "windows",
    )
