"""A video's editable details over time: runs of successive snapshots with the same details.

Each snapshot is compared with the one before it, and the changes are numbered.  Both steps
split a video by hour and carry the last snapshot, or the number of changes so far, from hour
to hour; a video with very many snapshots is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.operators.series import with_previous

DETAILS = ["title", "description", "category_id", "tags", "privacy_status"]
#: The snapshot fields that the history is made of.
VERSION_FIELDS = ["video_id", *DETAILS, "statistics", "timestamp"]
_ORDER = ["timestamp", "broker_timestamp", "partition", "offset"]


def video_versions(decoded: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """One row per video and version of its details, with validity times and view counts.

    ``decoded`` holds one row per message.  Snapshots are ordered by collection time, then
    arrival, so late ones find their place.  Details are compared exactly; a return to earlier
    details is a new version.  The latest version has no ``valid_to``.
    """
    rows = decoded.select(
        "video_id", *_ORDER, F.struct(*DETAILS).alias("details"), F.col("statistics.view_count").alias("views")
    )
    rows = with_previous(rows, "video_id", "timestamp", _ORDER, ["details"], bucket)
    rows = rows.withColumn("begins", (~F.col("_prev.details").eqNullSafe(F.col("details"))).cast("int")).drop("_prev")

    rows = rows.withColumn("hour", F.window("timestamp", bucket).start)
    so_far = F.sum("begins").over(Window.partitionBy("video_id", "hour").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, 0))
    earlier = Window.partitionBy("video_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("video_id", "hour").agg(F.sum("begins").alias("begun"))
    hours = hours.select("video_id", "hour", F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("before"))
    rows = rows.withColumn("so_far", so_far).join(hours, ["video_id", "hour"])
    rows = rows.withColumn("version", (F.col("before") + F.col("so_far")).cast("int"))

    order = F.struct(*_ORDER)
    counted = F.when(F.col("views").isNotNull(), order)
    versions = rows.groupBy("video_id", "version").agg(
        F.min_by("details", order).alias("details"),
        F.min("timestamp").alias("valid_from"),
        F.count("*").alias("snapshots"),
        F.min_by("views", counted).alias("first_views"),
        F.max_by("views", counted).alias("last_views"),
    )
    following = versions.select("video_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["video_id", "version"], "left").select(
        "video_id", "version", "details.*", "valid_from", "valid_to", "snapshots", "first_views", "last_views"
    )
