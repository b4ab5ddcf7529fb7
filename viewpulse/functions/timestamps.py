"""ISO-8601 time parsing and formatting.  Times are UTC throughout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Snapshot collection time: naive or Z-suffixed ISO text with up to six fraction digits.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?\z"

# Stored stats time: as above, also with a +hh:mm or -hh:mm offset.
STORED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"

# Document time normalisation: the four shapes rewritten to whole seconds plus Z.
NORMALIZE_PATTERN = r"^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})(\.\d{1,6})?Z?\z"


def parse_event_time(text: Column) -> Column:
    """Collection time of a snapshot; null for any other shape or an impossible date."""
    naive = F.regexp_replace(text, r"Z\z", "")
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(naive))


def parse_stored_time(text: Column) -> Column:
    """Stored ISO time with optional fraction and optional Z or offset; no offset means UTC."""
    return F.when(text.rlike(STORED_TIME_PATTERN), F.try_to_timestamp(text))


def iso_seconds(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` text (UTC session), truncated to the second."""
    return F.date_format(ts, ISO_SECONDS_FORMAT)


def normalize_time_text(text: Column) -> Column:
    """Rewrite the four accepted ISO shapes to whole seconds plus Z; leave anything else unchanged.

    The date and time must exist on the calendar; the fraction is dropped, not rounded.
    Applying it twice changes nothing.
    """
    head = F.regexp_extract(text, NORMALIZE_PATTERN, 1)
    parsed = F.when(
        text.rlike(NORMALIZE_PATTERN), F.try_to_timestamp(head, F.lit("y-M-d'T'H:m:s"))
    )
    return F.coalesce(iso_seconds(parsed), text)
