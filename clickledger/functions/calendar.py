"""Calendar helpers for the shop's fixed UTC+8 business day.

All results are computed with integer arithmetic on epoch values or with
explicit offsets in parse patterns, so they do not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The business day and window labels use a fixed UTC+8 offset.
LOCAL_OFFSET_MS = 8 * 3600 * 1000
DAY_MS = 86_400_000
TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_day(ms: Column | str, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """DATE of an epoch-millisecond value at the given fixed offset; null when no DATE can hold it."""
    days = F.floor(F.try_add(_col(ms), F.lit(offset_ms)) / F.lit(DAY_MS)).try_cast("int")
    return F.date_from_unix_date(days)


def is_calendar_day(day: Column | str) -> Column:
    """Whether a DATE lies in the years 1 to 9999."""
    return _col(day).between(F.lit("0001-01-01").cast("date"), F.lit("9999-12-31").cast("date"))


def local_label(ms: Column | str, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of an epoch-millisecond value at the offset; null when no DATE can hold its day."""
    local = F.try_add(_col(ms), F.lit(offset_ms))
    day = local_day(ms, offset_ms)
    sod = F.floor(F.pmod(local, F.lit(DAY_MS)) / F.lit(1000))
    return F.when(day.isNotNull(), F.format_string(
        "%s %02d:%02d:%02d",
        day.cast("string"),
        (sod / 3600).cast("int"),
        ((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"),
    ))


def epoch_seconds_local_day(seconds: Column | str, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """DATE of an epoch-second value (number or numeric text) at the offset."""
    return local_day(_col(seconds).try_cast("bigint") * F.lit(1000), offset_ms)


def utc_text_to_timestamp(text: Column | str) -> Column:
    """TIMESTAMP from 'yyyy-MM-dd HH:mm:ss' text that is in UTC.  Bad text gives null."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")),
                              F.lit(TEXT_TIME_FORMAT + " Z"))


def timestamp_local_day(ts: Column | str, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """DATE of a TIMESTAMP at the offset."""
    return local_day(F.unix_millis(_col(ts)), offset_ms)


def utc_text_local_day(text: Column | str, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """DATE at the offset of 'yyyy-MM-dd HH:mm:ss' UTC text."""
    return timestamp_local_day(utc_text_to_timestamp(text), offset_ms)
