"""Timestamp and validity interval helpers.

All timestamps are ``TIMESTAMP_NTZ`` and are never converted to a time-zone-aware type, so results
do not depend on the session time zone or on daylight-saving gaps.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, to_date, trunc

# Sentinel end for open-ended intervals. It is later than year 9999, which stored data may use.
END_OF_TIME = "TIMESTAMP_NTZ '+100000-01-01 00:00:00'"

WINDOW_END = f"coalesce(valid_to, {END_OF_TIME})"
HAS_DURATION = "(valid_to IS NULL OR valid_to > valid_from)"


def timestamp_literal(at: datetime) -> str:
    """Format a naive datetime as a SQL literal."""
    if at.tzinfo is not None:
        raise ValueError(
            "dimension times have no zone; convert to a naive datetime first"
        )
    return f"TIMESTAMP_NTZ '{at.isoformat(sep=' ')}'"


def instant(at: datetime) -> Column:
    """Convert a naive datetime to a literal column. ``lit`` would make it time-zone-aware."""
    return expr(timestamp_literal(at))


def is_valid_at(at: datetime) -> Column:
    """Return true for versions whose half-open interval ``[valid_from, valid_to)`` covers ``at``."""
    at_sql = timestamp_literal(at)
    return expr(f"valid_from <= {at_sql} AND (valid_to IS NULL OR valid_to > {at_sql})")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds elapsed from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(20, 6)")


def truncate_to_date(unit: str, timestamp: Column | str) -> Column:
    """Truncate to the first date of the ``week`` (Monday), ``month``, ``quarter`` or ``year``."""
    return trunc(to_date(timestamp), unit)
