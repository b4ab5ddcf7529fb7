"""ISO-8601 durations of videos, reduced to whole seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weeks, days, hours, minutes and whole seconds; a fraction of a second is truncated.
DURATION_PATTERN = (
    r"^P(?:(\d+)W)?(?:(\d+)D)?(?:(T)(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:\.\d+)?S)?)?\z"
)
_UNIT_SECONDS = {1: 604800, 2: 86400, 4: 3600, 5: 60, 6: 1}


def duration_parts(text: Column) -> dict[int, Column]:
    """Group values of the duration pattern, null where a part is absent."""
    return {
        g: F.nullif(F.regexp_extract(text, DURATION_PATTERN, g), F.lit("")) for g in (1, 2, 3, 4, 5, 6)
    }


def _total_seconds(parts: dict[int, Column]) -> Column:
    """The sum of the parts in seconds; null when it exceeds 64 bits."""
    total = F.lit(0).cast("bigint")
    for group, seconds in _UNIT_SECONDS.items():
        part = F.when(parts[group].isNull(), F.lit(0)).otherwise(parts[group].try_cast("bigint"))
        total = F.try_add(total, F.try_multiply(part, F.lit(seconds).cast("bigint")))
    return total


def duration_valid(text: Column) -> Column:
    """True for a well-formed duration of at most 64 bits of seconds, and for null text (which means ``PT0S``)."""
    parts = duration_parts(text)
    has_date_unit = parts[1].isNotNull() | parts[2].isNotNull()
    has_time_unit = parts[4].isNotNull() | parts[5].isNotNull() | parts[6].isNotNull()
    has_t = parts[3].isNotNull()
    ok = text.rlike(DURATION_PATTERN) & (has_date_unit | has_time_unit) & (has_time_unit | ~has_t) & _total_seconds(parts).isNotNull()
    return F.when(text.isNull(), F.lit(True)).otherwise(F.coalesce(ok, F.lit(False)))


def duration_seconds(text: Column) -> Column:
    """Whole seconds of a duration; 0 for null text, null when the text is not valid."""
    total = _total_seconds(duration_parts(text))
    return F.when(text.isNull(), F.lit(0).cast("bigint")).when(duration_valid(text), total)
