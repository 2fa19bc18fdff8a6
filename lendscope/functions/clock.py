"""Run timestamp helpers. Jobs read the clock once and pass the value on, so recomputed tasks are deterministic."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime truncated to seconds, matching the stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal that is independent of the session and system time zones."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")
