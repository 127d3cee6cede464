"""Keys that link the marts.

Keys are plain concatenations with no separator, and NULL as soon as any part
is NULL (``concat`` semantics, never ``concat_ws``).  The session id part is
the integer ``ga_session_id`` parameter as decimal text, or ``''`` when it is
absent or NULL, so events without a session id form one pseudo-session per
device.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmart.functions.attributes import event_param_int, event_param_string


def session_id() -> Column:
    """``ga_session_id``: session start in epoch seconds, unique within a device."""
    return event_param_int("ga_session_id")


def session_id_text() -> Column:
    return F.coalesce(session_id().cast("string"), F.lit(""))


def _timestamp_text() -> Column:
    return F.col("event_timestamp").cast("string")


def user_key() -> Column:
    """Device id plus login id; logging in yields a different user key."""
    return F.concat(F.col("user_pseudo_id"), F.coalesce(F.col("user_id"), F.lit("")))


def session_key() -> Column:
    return F.concat(F.col("user_pseudo_id"), session_id_text())


def event_key() -> Column:
    return F.concat(F.col("event_name"), F.col("user_pseudo_id"), session_id_text(), _timestamp_text())


def page_key(page_title: Column | None = None) -> Column:
    title = event_param_string("page_title") if page_title is None else page_title
    return F.concat(title, F.col("user_pseudo_id"), session_id_text(), _timestamp_text())


def funnel_key() -> Column:
    return F.concat(_timestamp_text(), F.col("user_pseudo_id"), session_id_text())
