"""ISO-8601 parsing and rendering of instants; the session zone is UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date and time with optional fraction and an optional Z or +-HH:MM offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

# Rendering patterns: with a UTC offset, and without one.
ISO_UTC_OFFSET = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
ISO_UTC_PLAIN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
FEED_MINUTE = "yyyy-MM-dd HH:mm:ss"


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to the UTC instant; no offset means UTC; anything else is NULL."""
    return F.when(text.rlike(ISO_DATETIME), text.try_cast("timestamp"))


def iso_utc(ts: Column) -> Column:
    """Instant as ``2025-03-03T00:01:00.200000+00:00``."""
    return F.date_format(ts, ISO_UTC_OFFSET)


def iso_utc_plain(ts: Column) -> Column:
    """Instant as ``2025-03-03T00:01:00.200000`` (UTC, no offset)."""
    return F.date_format(ts, ISO_UTC_PLAIN)


def minute_floor(ts: Column) -> Column:
    return F.date_trunc("minute", ts)
