"""Time columns: session start from the session id, dwell, UTC and Korea days.

Dates are derived with integer arithmetic on epoch values, so they do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1e6
MICROS_PER_DAY = 86_400_000_000
KOREA_OFFSET_MICROS = 9 * 3_600_000_000


def session_start_date(sid: Column) -> Column:
    """UTC date of a session id (epoch seconds)."""
    return F.date_from_unix_date(F.floor(sid / F.lit(86400)).cast("int"))


def session_start_time(sid: Column) -> Column:
    """UTC ``HH:mm:ss`` of a session id (epoch seconds); NULL without an id."""
    sec = F.pmod(sid, F.lit(86400))
    text = F.format_string(
        "%02d:%02d:%02d",
        (sec / 3600).cast("int"),
        ((sec % 3600) / 60).cast("int"),
        (sec % 60).cast("int"),
    )
    return F.when(sid.isNotNull(), text)


def utc_day(ts_micros: Column) -> Column:
    """UTC calendar date of an epoch-microsecond timestamp."""
    return F.date_from_unix_date(F.floor(ts_micros / F.lit(MICROS_PER_DAY)).cast("int"))


def korea_day(ts_micros: Column) -> Column:
    """Korea-time (UTC+9, no daylight saving) date of an epoch-microsecond timestamp."""
    return utc_day(ts_micros + F.lit(KOREA_OFFSET_MICROS))


def korea_day_text(ts_micros: Column) -> Column:
    """Korea-time date as ``yyyyMMdd`` text, the export's shard naming."""
    return F.date_format(korea_day(ts_micros), "yyyyMMdd")


def page_dwell(pos: Column, has_next: Column, ts: Column, next_ts: Column) -> Column:
    """Seconds to the next page view; 0 for a single page, -1 for the last page."""
    return (
        F.when(~has_next & (pos == 1), F.lit(0.0))
        .when(~has_next, F.lit(-1.0))
        .otherwise((next_ts - ts).cast("double") / F.lit(MICROS))
    )
