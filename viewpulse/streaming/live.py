"""The standing analytics job: both hourly tables kept current by one stream.

Every micro-batch is read and decoded once.  Its snapshots are counted into partial hourly
groups, and the documents of the hours they touch are written anew from all partial groups, so
that an hour spread over many batches gives what it would give at once.

Messages belong to triggers, equal stretches of broker time.  A trigger's watermark lies one
hour before the newest snapshot of all earlier triggers.  Snapshots of hours that ended by then
are kept out of both tables, and are stored instead, with the watermark that dropped them;
:func:`correct_late_hours` counts them later.

All progress is stored: Spark's checkpoint holds the place in the stream, the tables hold
everything else.  Each write replaces its own batch, so a batch repeated after a failure
changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewpulse.config import PROCESSING_TOPIC, WATERMARK_DELAY
from viewpulse.operators import documents as docs
from viewpulse.operators import metrics as m
from viewpulse.operators import partials as p
from viewpulse.operators.decode import checked_snapshots, engagement_ratio, flat_columns
from viewpulse.sinks import analytics as sink
from viewpulse.sinks.batches import BATCH_COL, FIRST_JOB_ID, read_batches, write_batch
from viewpulse.sources.messages import distinct_messages, of_topic

TRIGGER = "1 day"
JOBS = ("video", "channel")

_FLAT_DDL = (
    "partition int, offset bigint, video_id string, title string, channel_id string, channel_title string, publish_date string, "
    "view_count bigint, like_count bigint, comment_count bigint, event_timestamp timestamp, engagement_ratio double"
)
DROPPED_DDL = f"trigger_start timestamp, watermark timestamp, window_end timestamp, {_FLAT_DDL}"


@dataclass(frozen=True)
class LiveLayout:
    """Folders of the job's tables and checkpoint under one base folder."""

    base: str

    def table(self, name: str) -> str:
        return f"{self.base}/{name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/_checkpoints/live"


def _watermarks(spark: SparkSession, layout: LiveLayout, delay: str) -> DataFrame:
    """(trigger_start, watermark) of every trigger so far: a row for each stretch of time, not of data."""
    newest = read_batches(spark, layout.table("triggers"), "trigger_start timestamp, newest timestamp")
    newest = newest.groupBy("trigger_start").agg(F.max("newest").alias("newest"))
    earlier = Window.orderBy("trigger_start").rowsBetween(Window.unboundedPreceding, -1)
    return newest.select("trigger_start", (F.max("newest").over(earlier) - F.expr(f"interval {delay}")).alias("watermark"))


def _upsert(spark: SparkSession, layout: LiveLayout, touched: dict[str, DataFrame], batch_id: int, write_time: datetime) -> None:
    """Write the documents of all (hour, id) in ``touched`` from the partial groups stored so far."""
    for job in JOBS:
        ids = touched[job].where(F.col(f"{job}_id").isNotNull()).select("date", "window_start", f"{job}_id").distinct()
        first, last = ids.agg(F.min("date"), F.max("date")).first()
        if first is None:
            continue
        ddl = p.VIDEO_PARTS_DDL if job == "video" else p.CHANNEL_PARTS_DDL
        rows = read_batches(spark, layout.table(f"{job}_hours"), ddl).where(F.col("date").between(first, last))
        rows = rows.join(ids, ["date", "window_start", f"{job}_id"], "left_semi")
        if job == "video":
            made = docs.video_documents(m.hourly_rates(p.merge_videos(rows)), write_time)
        else:
            made = docs.channel_documents(p.merge_channels(rows), write_time)
        sink.write_documents(made, layout.table(f"{job}_analytics"), batch_id)


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def count_batch(batch: DataFrame, batch_id: int, layout: LiveLayout, trigger: str = TRIGGER, delay: str = WATERMARK_DELAY) -> None:
    """Count one batch of messages into both tables and store what is late or can't be decoded."""
    spark = batch.sparkSession
    decoded = checked_snapshots(batch).persist()
    try:
        bad = decoded.where("reason is not null").select(
            "topic", "partition", "offset", F.col("broker_timestamp").alias("timestamp"), "value", "reason"
        )
        write_batch(bad, layout.table("rejects"), batch_id)

        trigger_start = F.window("broker_timestamp", trigger).start.alias("trigger_start")
        flat = decoded.where("reason is null and is_object").select("partition", "offset", trigger_start, *flat_columns())
        flat = m.tumbling_windows(engagement_ratio(flat)).drop("window_start")
        write_batch(flat.groupBy("trigger_start").agg(F.max("event_timestamp").alias("newest")), layout.table("triggers"), batch_id)

        marked = flat.join(F.broadcast(_watermarks(spark, layout, delay)), "trigger_start")
        late = F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False))
        write_batch(marked.where(late).select(*_columns(DROPPED_DDL)), layout.table("dropped"), batch_id)

        kept = marked.where(~late)
        write_batch(p.video_partials(kept), layout.table("video_hours"), batch_id, partition_by=["date"])
        write_batch(p.channel_partials(kept), layout.table("channel_hours"), batch_id, partition_by=["date"])
    finally:
        decoded.unpersist()
    own = F.col(BATCH_COL) == batch_id
    touched = {
        "video": read_batches(spark, layout.table("video_hours"), p.VIDEO_PARTS_DDL).where(own),
        "channel": read_batches(spark, layout.table("channel_hours"), p.CHANNEL_PARTS_DDL).where(own),
    }
    _upsert(spark, layout, touched, batch_id, _now())


def _columns(ddl: str) -> list[str]:
    return [field.split()[0] for field in ddl.split(", ")]


def start_live(
    messages: DataFrame, layout: LiveLayout, *, trigger: str = TRIGGER, delay: str = WATERMARK_DELAY,
    every: str | None = "1 minute", repeats: bool = True,
) -> StreamingQuery:
    """Start the job over a stream of messages; it runs until stopped, or with ``every=None`` until the input is used up.

    ``repeats`` removes repeated messages, for which the job remembers each position it has
    seen.  A Kafka source repeats none; switch it off there.
    """
    stream = of_topic(messages, PROCESSING_TOPIC)
    stream = distinct_messages(stream) if repeats else stream
    writer = stream.writeStream.option("checkpointLocation", layout.checkpoint).outputMode("append")
    writer = writer.foreachBatch(lambda batch, batch_id: count_batch(batch, batch_id, layout, trigger, delay))
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def dropped_rows(spark: SparkSession, layout: LiveLayout) -> DataFrame:
    """Snapshots that the watermark kept out of each hourly table, with the trigger and the watermark."""
    rows = read_batches(spark, layout.table("dropped"), DROPPED_DDL)
    return rows.select(
        F.explode(F.array(*map(F.lit, JOBS))).alias("job"), "trigger_start", "watermark", "partition", "offset", "video_id",
        "event_timestamp", "window_end",
    )


def _values(job: str) -> list[Column | str]:
    """The document columns that both tables have in common, under common names."""
    names = ["engagement_rate", "total_views", "total_likes", "total_comments"]
    if job == "channel":
        names = ["avg_engagement", "avg_views", "avg_likes", "avg_comments"]
    return [F.col(name).cast("double").alias(to) for name, to in zip(names, ("engagement", "views", "likes", "comments"))]


def live_documents(spark: SparkSession, layout: LiveLayout) -> DataFrame:
    """The current documents of both tables in common columns."""
    def common(job: str, table: DataFrame) -> DataFrame:
        video_id = F.col("video_id") if job == "video" else F.lit(None).cast("string").alias("video_id")
        return table.select(
            F.lit(f"{job}_analytics").alias("index_name"), "doc_id", video_id, "channel_id", "channel_title", "publish_date",
            *_values(job), "window_start", "window_end",
        )

    videos = common("video", sink.read_video_analytics(spark, layout.table("video_analytics")))
    return videos.unionByName(common("channel", sink.read_channel_analytics(spark, layout.table("channel_analytics"))))


def correct_late_hours(spark: SparkSession, layout: LiveLayout, report: str) -> DataFrame:
    """Count the dropped snapshots after all, and return what changed: the documents with a dropped snapshot.

    Only their documents are written.  Each batch's dropped snapshots have a place of their own
    among the partial groups, so that a further run changes nothing.  The values before and
    after are stored in the new folder ``report``.
    """
    dropped = read_batches(spark, layout.table("dropped"), DROPPED_DDL)
    last = dropped.agg(F.max(BATCH_COL)).first()[0]
    ids = [
        m.tumbling_windows(dropped).where(F.col(f"{job}_id").isNotNull())
        .groupBy(docs.document_id(F.col(f"{job}_id"), F.col("window_start")).alias("doc_id")).agg(F.count("*").alias("dropped"))
        .select(F.lit(f"{job}_analytics").alias("index_name"), "doc_id", "dropped")
        for job in JOBS
    ]
    counted = ids[0].union(ids[1])
    values = ["engagement", "views", "likes", "comments"]
    current = live_documents(spark, layout).select("index_name", "doc_id", *values)
    counted.join(current.withColumn("known", F.lit(True)), ["index_name", "doc_id"], "left").write.parquet(f"{report}/before")

    if last is not None:
        hours = {"video": p.video_partials(dropped, also=[BATCH_COL]), "channel": p.channel_partials(dropped, also=[BATCH_COL])}
        for job, rows in hours.items():
            write_batch(rows, layout.table(f"{job}_hours"), F.col(BATCH_COL) + FIRST_JOB_ID, partition_by=["date"])
        _upsert(spark, layout, hours, FIRST_JOB_ID + last, _now())

    before = spark.read.parquet(f"{report}/before")
    before = before.select("index_name", "doc_id", "dropped", F.col("known").isNull().alias("is_new"), *[F.col(v).alias(f"old_{v}") for v in values])
    after = live_documents(spark, layout).select("index_name", "doc_id", *values)
    before.join(after, ["index_name", "doc_id"]).write.parquet(f"{report}/changes")
    return spark.read.parquet(f"{report}/changes")
