"""Epoch-millisecond conversions and time text formats (all UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss'Z'"
READABLE_SECONDS = "yyyy-MM-dd HH:mm:ss"

# Epoch milliseconds representable as a timestamp between years 0001 and 9999.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def _in_range(ms: Column) -> Column:
    return ms.between(F.lit(_MIN_MS), F.lit(_MAX_MS))


def ms_to_timestamp(ms: Column) -> Column:
    """Epoch ms -> timestamp; NULL outside the years 0001 to 9999."""
    return F.when(_in_range(ms), F.timestamp_millis(ms))


def ms_to_second(ms: Column) -> Column:
    """Epoch ms -> timestamp, the fraction of a second dropped (toward zero)."""
    ms = ms.cast("long")
    whole = ((ms - ms % 1000) / 1000).cast("long")
    return F.when(_in_range(ms), F.timestamp_seconds(whole))


def ms_to_nearest_second(ms: Column) -> Column:
    """Epoch ms -> timestamp at the nearest second, ties to even (2500 -> 2, 3500 -> 4)."""
    secs = F.bround(ms.cast("decimal(20,0)") / F.lit(1000), 0).cast("long")
    return F.when(_in_range(ms), F.timestamp_seconds(secs))


def iso_text(ts: Column) -> Column:
    """Timestamp -> ``yyyy-MM-ddTHH:mm:ssZ`` (session time zone must be UTC)."""
    return F.date_format(ts, ISO_SECONDS)


def readable_text(ts: Column) -> Column:
    """Timestamp -> ``yyyy-MM-dd HH:mm:ss`` (session time zone must be UTC)."""
    return F.date_format(ts, READABLE_SECONDS)


def epoch_ms(ts: Column) -> Column:
    """Timestamp -> epoch milliseconds."""
    return F.unix_millis(ts)
