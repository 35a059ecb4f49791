"""Helpers for time-zone-naive timestamps. None of them depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERNS = (
    r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?",
    r"\d{4}/\d\d/\d\d \d\d:\d\d",
)


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (space or ``T``, optional fractional seconds) or ``yyyy/MM/dd HH:mm``.

    Leading and trailing spaces are ignored. Other formats and invalid dates return null.
    """
    has_valid_format = text.rlike(
        rf"\A *(?!0000)(?:{'|'.join(_TIMESTAMP_PATTERNS)}) *\z"
    )
    return F.when(
        has_valid_format,
        F.replace(F.trim(text), F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"),
    )


def time_literal(timestamp: datetime) -> Column:
    """Convert a ``datetime`` to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the fractional minutes from ``start`` to ``end``, with microsecond precision."""
    return seconds_between(start, end) / 60


def add_minutes(timestamp: Column, minutes: Column) -> Column:
    """Add ``minutes`` to a timestamp."""
    return timestamp + minutes * F.expr("INTERVAL 1 MINUTE")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return add_minutes(
        timestamp.cast("date").cast("timestamp_ntz"), F.hour(timestamp) * 60
    )


def format_log_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(timestamp.cast("string"), 1, 19)


def format_file_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss``."""
    return F.translate(format_log_timestamp(timestamp), " -:", "_")


def format_compact_date(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd``."""
    return F.substring(format_file_timestamp(timestamp), 1, 8)
