"""viewpulse: video and channel statistics analytics on Spark.

The library turns periodic video snapshots (cumulative view, like and comment
counters) into hourly growth and engagement metrics, keeps current-state and
history tables, validates and reconciles stored documents, searches titles and
builds dashboard reports.  Every step is a DataFrame function shared by batch
jobs and Structured Streaming queries.
"""

__version__ = "0.1.0"
