"""Dashboard and stored-collection report jobs.

The stored collections hold only rows that pass write-time validation, so every
job reads them through the validators.  When no channel or title is given, the
dashboard's default selection is used: the title listed first by
``channel_titles`` and the channel it resolves to.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.config import DEFAULT_AS_OF, LOOKBACK_HOURS, TOP_K
from viewpulse.operators import quality as q
from viewpulse.operators import reports as r
from viewpulse.operators import rollups
from viewpulse.plans import common
from viewpulse.schemas import CHANNEL_STATS_DDL, VIDEO_STATS_DDL
from viewpulse.plans.analytics import FLAT_SNAPSHOTS_SQL
from viewpulse.plans.analytics import VIDEO_HOURLY_SQL as _VIDEO_HOURLY_SQL
from viewpulse.session import run_dir
from viewpulse.sinks.batches import read_batches, rebuild_table


def _stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ddl = CHANNEL_STATS_DDL if name == "channel_stats" else VIDEO_STATS_DDL
    return common.table_with_schema(spark, data_dir, name, ddl)


def _channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.valid_channel_stats(_stored(spark, data_dir, "channel_stats"))


def _video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.valid_video_stats(_stored(spark, data_dir, "video_stats"))


def _lookback(spark, data_dir, as_of, hours) -> DataFrame:
    return r.channel_stats_lookback(_channel_stats(spark, data_dir), as_of, hours)


def _chosen_title(lookback: DataFrame, title: str | None) -> DataFrame:
    """One-row DataFrame with the chosen title (the first listed one by default)."""
    if title is not None:
        return lookback.sparkSession.createDataFrame([(title,)], "channel_title string")
    first = F.min(F.struct(r.STORED_TS, "channel_title")).alias("first")
    return lookback.where(F.col("channel_title").isNotNull()).agg(first).select("first.channel_title")


def _chosen_channel(lookback: DataFrame, title: str | None) -> DataFrame:
    chosen = _chosen_title(lookback, title)
    matches = lookback.join(F.broadcast(chosen), "channel_title", "left_semi")
    return matches.orderBy(r.STORED_TS, "channel_id").limit(1).select("channel_id")


def _video_lookback(spark, data_dir, channel_id, as_of, hours, title=None) -> DataFrame:
    videos = _video_stats(spark, data_dir)
    if channel_id is not None:
        return r.video_stats_lookback(videos, channel_id, as_of, hours)
    chosen = _chosen_channel(_lookback(spark, data_dir, as_of, hours), title)
    return r.recent(videos, as_of, hours).join(F.broadcast(chosen), "channel_id", "left_semi").select(
        "video_id", "title", "channel_id", "channel_title", "publish_date", "view_count", "like_count",
        "timestamp", r.STORED_TS,
    )


def validate_video_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate stored video stats; valid and rejected rows are written apart."""
    checked = q.validate_video_stats(_stored(spark, data_dir, "video_stats"))
    base = out_dir or run_dir(spark, "video_stats_validation")
    checked.write.mode("errorifexists").partitionBy("valid").parquet(base)
    return checked


def validate_channel_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate stored channel stats; valid and rejected rows are written apart."""
    checked = q.validate_channel_stats(_stored(spark, data_dir, "channel_stats"))
    base = out_dir or run_dir(spark, "channel_stats_validation")
    checked.write.mode("errorifexists").partitionBy("valid").parquet(base)
    return checked


def channel_stats_lookback(spark, data_dir, as_of: datetime = DEFAULT_AS_OF, hours: float = LOOKBACK_HOURS) -> DataFrame:
    """Valid channel stats rows of the last ``hours`` before ``as_of``, oldest first."""
    return _lookback(spark, data_dir, as_of, hours).orderBy(r.STORED_TS)


def video_stats_lookback(
    spark, data_dir, channel_id: str | None = None, as_of: datetime = DEFAULT_AS_OF, hours: float = LOOKBACK_HOURS
) -> DataFrame:
    """One channel's valid video stats rows of the last ``hours``, oldest first."""
    return _video_lookback(spark, data_dir, channel_id, as_of, hours).orderBy(r.STORED_TS)


def channel_by_title(spark, data_dir, title: str | None = None, as_of: datetime = DEFAULT_AS_OF, hours: float = LOOKBACK_HOURS) -> DataFrame:
    """The channel id a dashboard title resolves to."""
    return _chosen_channel(_lookback(spark, data_dir, as_of, hours), title)


def channel_drilldown(spark, data_dir, title: str | None = None, as_of: datetime = DEFAULT_AS_OF, hours: float = LOOKBACK_HOURS) -> DataFrame:
    """Recent video stats rows of the channel a title resolves to."""
    return _video_lookback(spark, data_dir, None, as_of, hours, title).orderBy(r.STORED_TS)


def engagement_series(spark, data_dir, as_of: datetime = DEFAULT_AS_OF, hours: float = LOOKBACK_HOURS) -> DataFrame:
    """One engagement series per channel title over the look-back."""
    return r.engagement_series(_lookback(spark, data_dir, as_of, hours))


def video_metric_series(spark, data_dir, channel_id: str | None = None, as_of: datetime = DEFAULT_AS_OF, hours: float = LOOKBACK_HOURS) -> DataFrame:
    """Views and likes over time for one channel."""
    return r.video_metric_series(_video_lookback(spark, data_dir, channel_id, as_of, hours))


def video_details(spark, data_dir, channel_id: str | None = None, as_of: datetime = DEFAULT_AS_OF, hours: float = LOOKBACK_HOURS) -> DataFrame:
    """Detail rows of one channel's recent video stats."""
    return r.video_details(_video_lookback(spark, data_dir, channel_id, as_of, hours))


def channel_titles(spark, data_dir, as_of: datetime = DEFAULT_AS_OF, hours: float = LOOKBACK_HOURS) -> DataFrame:
    """Distinct channel titles in order of first appearance."""
    return r.channel_titles(_lookback(spark, data_dir, as_of, hours))


def overview_kpis(spark, data_dir, as_of: datetime = DEFAULT_AS_OF, hours: float = LOOKBACK_HOURS) -> DataFrame:
    """Headline figures over the look-back."""
    return r.overview_kpis(_lookback(spark, data_dir, as_of, hours))


def approx_overview_kpis(spark, data_dir, as_of: datetime = DEFAULT_AS_OF, hours: float | None = None) -> DataFrame:
    """Headline figures with an approximate distinct channel count, over any number of hours (None: all up to ``as_of``).

    The count comes from one sketch in the same pass: exact for small numbers, within a few percent beyond.
    """
    until = F.lit(as_of).cast("timestamp")
    rows = r.with_stored_ts(_channel_stats(spark, data_dir)).where(F.col(r.STORED_TS) <= until)
    if hours is not None:
        rows = rows.where(F.col(r.STORED_TS) >= until - F.make_dt_interval(mins=F.lit(round(hours * 60))))
    return r.overview_kpis(rows, approximate=True)


def top_channels(spark, data_dir, as_of: datetime = DEFAULT_AS_OF, hours: float = LOOKBACK_HOURS, k: int = TOP_K) -> DataFrame:
    """Top channel titles by mean engagement."""
    return r.top_channels(_lookback(spark, data_dir, as_of, hours), k)


def kpi_labels(spark, data_dir, as_of: datetime = DEFAULT_AS_OF, hours: float = LOOKBACK_HOURS) -> DataFrame:
    """Display labels of the headline figures and top-channel bars."""
    lookback = _lookback(spark, data_dir, as_of, hours)
    return r.kpi_labels(r.overview_kpis(lookback), r.top_channels(lookback))


def channel_engagement(spark, data_dir) -> DataFrame:
    """Per-channel engagement over all stored channel windows."""
    return r.channel_engagement(_channel_stats(spark, data_dir))


def video_trends(spark, data_dir) -> DataFrame:
    """Per-video averages, growth and tracking span over all stored video stats."""
    return r.video_trends(_video_stats(spark, data_dir))


def engagement_histogram(spark, data_dir, as_of: datetime = DEFAULT_AS_OF, start: datetime | None = None, interval: str = "1 hour") -> DataFrame:
    """Mean engagement ratio per time bucket of the flat snapshots."""
    return r.engagement_histogram(common.flat(spark, data_dir), as_of, start, interval)


def top_videos(spark, data_dir, k: int = TOP_K) -> DataFrame:
    """Top title keywords by highest view count."""
    return r.top_videos(common.flat(spark, data_dir), k)


def trending_videos(spark, data_dir, as_of: datetime = DEFAULT_AS_OF, hours: float = LOOKBACK_HOURS, k: int = TOP_K) -> DataFrame:
    """Videos with the most view growth over the last ``hours`` of hourly windows."""
    from viewpulse.operators.metrics import video_hourly

    return r.trending_videos(video_hourly(common.flat(spark, data_dir)), as_of, hours, k)


def kpi_history(
    spark: SparkSession, data_dir: str, rollups_dir: str | None = None, spans: tuple[int, ...] = (24, 168, 720)
) -> DataFrame:
    """Headline figures at every full hour over the last day, week and month, from stored hourly roll-ups.

    The roll-ups in ``rollups_dir`` are rebuilt from the stats rows; later rows can be added
    there as further batches.
    """
    path = rollups_dir or run_dir(spark, "channel_rollups")
    rebuild_table(rollups.hourly_rollups(_channel_stats(spark, data_dir)), path)
    return rollups.kpi_history(read_batches(spark, path, rollups.ROLLUPS_DDL), spans)


def dashboard_report(
    spark, data_dir, as_of: datetime = DEFAULT_AS_OF, hours: float = LOOKBACK_HOURS, title: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The dashboard: headline figures, titles, series, top channels and one channel's drill-down.

    The look-back is materialised once and every report reads it; the reports are
    written under ``out_dir`` and the headline row is returned.
    """
    base = out_dir or run_dir(spark, "dashboard")
    lookback = _lookback(spark, data_dir, as_of, hours).persist()
    try:
        kpis = r.overview_kpis(lookback)
        kpis.write.mode("errorifexists").parquet(f"{base}/overview_kpis")
        result = spark.read.parquet(f"{base}/overview_kpis")
        if result.isEmpty():
            return result
        r.channel_titles(lookback).write.mode("errorifexists").parquet(f"{base}/channel_titles")
        r.engagement_series(lookback).write.mode("errorifexists").parquet(f"{base}/engagement_series")
        r.top_channels(lookback).write.mode("errorifexists").parquet(f"{base}/top_channels")
        chosen = _chosen_channel(lookback, title)
        drill = r.recent(_video_stats(spark, data_dir), as_of, hours).join(F.broadcast(chosen), "channel_id", "left_semi").persist()
        try:
            r.video_metric_series(drill).write.mode("errorifexists").parquet(f"{base}/video_metric_series")
            r.video_details(drill).write.mode("errorifexists").parquet(f"{base}/video_details")
        finally:
            drill.unpersist()
        return result
    finally:
        lookback.unpersist()


def index_dashboard(
    spark, data_dir, as_of: datetime = DEFAULT_AS_OF, interval: str = "1 hour", out_dir: str | None = None
) -> DataFrame:
    """The saved index dashboard: top video titles, with the engagement histogram written beside."""
    base = out_dir or run_dir(spark, "index_dashboard")
    flat = common.flat(spark, data_dir).persist()
    try:
        r.engagement_histogram(flat, as_of, None, interval).write.mode("errorifexists").parquet(f"{base}/engagement_histogram")
        r.top_videos(flat).write.mode("errorifexists").parquet(f"{base}/top_videos")
    finally:
        flat.unpersist()
    return spark.read.parquet(f"{base}/top_videos")


# DuckDB SQL for the report queries, with as_of 2026-03-31T00:00:00Z and 24 hours.
# Stored time text parses as ISO-8601 with optional fraction and optional Z or offset.
_STORED_TS_SQL = r"""(CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?(Z|[+-]\d{{2}}:\d{{2}})?')
  THEN TRY_CAST(regexp_extract({c}, '^(\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?)', 1) AS TIMESTAMP)
       - CASE WHEN regexp_matches({c}, '[+-]\d{{2}}:\d{{2}}$')
              THEN (CASE WHEN regexp_extract({c}, '([+-])\d{{2}}:\d{{2}}$', 1) = '-' THEN -1 ELSE 1 END)
                   * to_minutes(CAST(regexp_extract({c}, '(\d{{2}}):(\d{{2}})$', 1) AS BIGINT) * 60
                                + CAST(regexp_extract({c}, ':(\d{{2}})$', 1) AS BIGINT))
              ELSE INTERVAL 0 MINUTE END END)"""

VALIDATE_VIDEO_STATS_SQL = """
SELECT *, len(errors) = 0 AS valid FROM (
  SELECT *, list_filter([
      CASE WHEN video_id IS NULL THEN 'video_id_missing' END,
      CASE WHEN title IS NULL THEN 'title_missing' END,
      CASE WHEN channel_id IS NULL THEN 'channel_id_missing' END,
      CASE WHEN channel_title IS NULL THEN 'channel_title_missing' END,
      CASE WHEN publish_date IS NULL THEN 'publish_date_missing' END,
      CASE WHEN view_count < 0 THEN 'view_count_negative' END,
      CASE WHEN like_count < 0 THEN 'like_count_negative' END,
      CASE WHEN "timestamp" IS NULL THEN 'timestamp_missing' END], lambda x: x IS NOT NULL) AS errors
  FROM video_stats) v
"""

VALIDATE_CHANNEL_STATS_SQL = """
SELECT *, len(errors) = 0 AS valid FROM (
  SELECT *, list_filter([
      CASE WHEN channel_id IS NULL THEN 'channel_id_missing' END,
      CASE WHEN channel_title IS NULL THEN 'channel_title_missing' END,
      CASE WHEN avg_engagement < 0 THEN 'avg_engagement_negative' END,
      CASE WHEN avg_likes < 0 THEN 'avg_likes_negative' END,
      CASE WHEN avg_views < 0 THEN 'avg_views_negative' END,
      CASE WHEN video_count < 0 THEN 'video_count_negative' END,
      CASE WHEN window_start IS NULL THEN 'window_start_missing' END,
      CASE WHEN window_end IS NULL THEN 'window_end_missing' END,
      CASE WHEN "timestamp" IS NULL THEN 'timestamp_missing' END], lambda x: x IS NOT NULL) AS errors
  FROM channel_stats) c
"""

_VALID_CHANNEL_STATS_SQL = """
SELECT * FROM channel_stats
WHERE channel_id IS NOT NULL AND channel_title IS NOT NULL AND window_start IS NOT NULL
  AND window_end IS NOT NULL AND "timestamp" IS NOT NULL
  AND coalesce(avg_engagement >= 0, true) AND coalesce(avg_likes >= 0, true)
  AND coalesce(avg_views >= 0, true) AND coalesce(video_count >= 0, true)
"""

_VALID_VIDEO_STATS_SQL = """
SELECT * FROM video_stats
WHERE video_id IS NOT NULL AND title IS NOT NULL AND channel_id IS NOT NULL AND channel_title IS NOT NULL
  AND publish_date IS NOT NULL AND "timestamp" IS NOT NULL
  AND coalesce(view_count >= 0, true) AND coalesce(like_count >= 0, true)
"""

CHANNEL_STATS_LOOKBACK_SQL = f"""
SELECT * FROM (SELECT *, {_STORED_TS_SQL.format(c='"timestamp"')} AS ts FROM ({_VALID_CHANNEL_STATS_SQL}) v) x
WHERE ts BETWEEN TIMESTAMP '2026-03-30 00:00:00' AND TIMESTAMP '2026-03-31 00:00:00'
"""

ENGAGEMENT_SERIES_SQL = f"""
SELECT channel_title, ts, avg_engagement FROM ({CHANNEL_STATS_LOOKBACK_SQL}) l WHERE channel_title IS NOT NULL
"""

CHANNEL_TITLES_SQL = f"""
SELECT channel_title, first_ts, CAST(row_number() OVER (ORDER BY first_ts, channel_title) AS INTEGER) AS position
FROM (SELECT channel_title, min(ts) AS first_ts FROM ({CHANNEL_STATS_LOOKBACK_SQL}) l
      WHERE channel_title IS NOT NULL GROUP BY channel_title) g
"""

OVERVIEW_KPIS_SQL = f"""
SELECT count(DISTINCT channel_id) AS total_channels,
       CAST(coalesce(sum(video_count), 0) AS BIGINT) AS total_videos,
       coalesce(avg(avg_engagement), 0.0) AS avg_engagement,
       CAST(coalesce(trunc(avg(avg_likes)), 0) AS BIGINT) AS avg_likes
FROM ({CHANNEL_STATS_LOOKBACK_SQL}) l
HAVING count(*) > 0
"""

TOP_CHANNELS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY round(avg_engagement, 6) DESC NULLS LAST, channel_title) AS INTEGER) AS rank,
       channel_title, avg_engagement, avg_likes, avg_views, total_videos
FROM (SELECT channel_title, avg(avg_engagement) AS avg_engagement, avg(avg_likes) AS avg_likes,
             avg(avg_views) AS avg_views, CAST(sum(video_count) AS BIGINT) AS total_videos
      FROM ({CHANNEL_STATS_LOOKBACK_SQL}) l WHERE channel_title IS NOT NULL GROUP BY channel_title) g
QUALIFY rank <= 10
"""

CHANNEL_ENGAGEMENT_SQL = f"""
SELECT channel_id, channel_title, avg(avg_engagement) AS overall_engagement, avg(avg_likes) AS overall_likes,
       avg(avg_views) AS overall_views, CAST(sum(video_count) AS BIGINT) AS total_videos,
       min(window_start) AS first_seen, max(window_end) AS last_seen
FROM ({_VALID_CHANNEL_STATS_SQL}) v GROUP BY channel_id, channel_title
"""

VIDEO_TRENDS_SQL = f"""
SELECT video_id, title, channel_id, channel_title, publish_date,
       avg(view_count) AS avg_views, avg(like_count) AS avg_likes,
       max(view_count) - min(view_count) AS view_growth, max(like_count) - min(like_count) AS like_growth,
       count(*) AS data_points, min(ts) AS first_tracked, max(ts) AS last_tracked
FROM (SELECT *, {_STORED_TS_SQL.format(c='"timestamp"')} AS ts FROM ({_VALID_VIDEO_STATS_SQL}) v) x
GROUP BY ALL
"""

ENGAGEMENT_HISTOGRAM_SQL = """
SELECT time_bucket(INTERVAL 1 hour, event_timestamp) AS bucket_start, count(*) AS "rows",
       avg(engagement_ratio) AS avg_engagement
FROM ({flat}) f
WHERE event_timestamp BETWEEN TIMESTAMP '2025-03-31 00:00:00' AND TIMESTAMP '2026-03-31 00:00:00'
GROUP BY ALL
"""

TOP_VIDEOS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY max_views DESC, title) AS INTEGER) AS rank, title, max_views
FROM (SELECT title, max(view_count) AS max_views FROM ({flat}) f
      WHERE title IS NOT NULL AND length(title) <= 256 AND view_count IS NOT NULL GROUP BY title) g
QUALIFY rank <= 10
"""

ENGAGEMENT_HISTOGRAM_SQL = ENGAGEMENT_HISTOGRAM_SQL.format(flat=FLAT_SNAPSHOTS_SQL)
TOP_VIDEOS_SQL = TOP_VIDEOS_SQL.format(flat=FLAT_SNAPSHOTS_SQL)

# The dashboard's default selection: the title listed first, and the channel id of its
# earliest look-back row (ties by channel id).
CHANNEL_BY_TITLE_SQL = f"""
WITH l AS ({CHANNEL_STATS_LOOKBACK_SQL}), t AS (SELECT channel_title FROM ({CHANNEL_TITLES_SQL}) x WHERE position = 1)
SELECT channel_id FROM l WHERE channel_title IN (SELECT channel_title FROM t)
ORDER BY ts, channel_id LIMIT 1
"""

VIDEO_STATS_LOOKBACK_SQL = f"""
SELECT * FROM (SELECT *, {_STORED_TS_SQL.format(c='"timestamp"')} AS ts FROM ({_VALID_VIDEO_STATS_SQL}) v) x
WHERE ts BETWEEN TIMESTAMP '2026-03-30 00:00:00' AND TIMESTAMP '2026-03-31 00:00:00'
  AND channel_id IN ({CHANNEL_BY_TITLE_SQL})
"""

VIDEO_METRIC_SERIES_SQL = f"""
SELECT ts, video_id, title, view_count, like_count FROM ({VIDEO_STATS_LOOKBACK_SQL}) l
"""

VIDEO_DETAILS_SQL = f"""
SELECT title, view_count, like_count, "timestamp" FROM ({VIDEO_STATS_LOOKBACK_SQL}) l
"""

KPI_LABELS_SQL = f"""
SELECT 'kpi' AS kind, CAST(NULL AS INTEGER) AS rank,
       format('{{:.2f}}', avg_engagement * 100) || '%' AS engagement_label,
       format('{{:,}}', avg_likes) AS likes_label
FROM ({OVERVIEW_KPIS_SQL}) k
UNION ALL
SELECT 'top', rank, CASE WHEN avg_engagement IS NOT NULL THEN format('{{:.2f}}', avg_engagement * 100) || '%' END, NULL
FROM ({TOP_CHANNELS_SQL}) t
"""

APPROX_OVERVIEW_KPIS_SQL = f"""
SELECT count(DISTINCT channel_id) AS total_channels,
       CAST(coalesce(sum(video_count), 0) AS BIGINT) AS total_videos,
       coalesce(avg(avg_engagement), 0.0) AS avg_engagement,
       CAST(coalesce(trunc(avg(avg_likes)), 0) AS BIGINT) AS avg_likes
FROM (SELECT *, {_STORED_TS_SQL.format(c='"timestamp"')} AS ts FROM ({_VALID_CHANNEL_STATS_SQL}) v) x
WHERE ts <= TIMESTAMP '2026-03-31 00:00:00'
HAVING count(*) > 0
"""

TRENDING_VIDEOS_SQL = f"""
WITH h AS ({_VIDEO_HOURLY_SQL})
SELECT CAST(row_number() OVER (ORDER BY views_growth DESC NULLS LAST, video_id) AS INTEGER) AS rank,
       video_id, names.title AS title, names.channel_title AS channel_title,
       views_growth, likes_growth, comments_growth, windows
FROM (
  SELECT video_id, CAST(sum(views_growth) AS BIGINT) AS views_growth, CAST(sum(likes_growth) AS BIGINT) AS likes_growth,
         CAST(sum(comments_growth) AS BIGINT) AS comments_growth, count(*) AS windows,
         arg_max({{'title': title, 'channel_title': channel_title}}, {{'w': window_start, 't': title, 'c': channel_title}}) AS names
  FROM h
  WHERE window_start >= TIMESTAMP '2026-03-30 00:00:00' AND window_end <= TIMESTAMP '2026-03-31 00:00:00' AND video_id IS NOT NULL
  GROUP BY video_id
) g
QUALIFY rank <= 10
"""
