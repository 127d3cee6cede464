"""Per-session and per-user aggregates.

All are ``groupBy().agg()`` with partial aggregation, so a hot key (the NULL
session key, a monitoring device) is combined map-side and shuffles as a
handful of partial rows.  Representative values use ``min``: deterministic,
order-independent, non-NULL whenever any row is, and equal to the common
value when all rows agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.config import KpiRule
from clickmart.functions.attributes import event_param_int, event_param_string
from clickmart.functions.keys import session_id, session_key, user_key
from clickmart.functions.rules import is_page_view, login_flag, rule_condition
from clickmart.functions.text import strip_url_query
from clickmart.functions.time import page_dwell, session_start_date, session_start_time
from clickmart.operators.filters import exclude_auto_events
from clickmart.operators.joins import join_spread, nth_page_url, null_safe_left_join
from clickmart.operators.sequence import DEFAULT_CHUNK_ROWS, DEFAULT_HOT_KEY_ROWS, running_count, sequence_within

MICROS = 1e6
VISIT_GAP_MICROS = 30 * 60 * 1_000_000


def with_device(ev: DataFrame) -> DataFrame:
    """Rows that carry a device id."""
    return ev.where(F.col("user_pseudo_id").isNotNull())


def span_seconds(lo: Column, hi: Column) -> Column:
    return (hi - lo).cast("double") / F.lit(MICROS)


def session_duration(ev: DataFrame) -> DataFrame:
    """First-to-last event span in seconds per session key, any event type."""
    ts = F.col("event_timestamp")
    return ev.groupBy(session_key().alias("session_key")).agg(
        span_seconds(F.min(ts), F.max(ts)).alias("session_length_seconds")
    )


def user_total_time(ev: DataFrame) -> DataFrame:
    """Sum of per-(user key, session id) spans in seconds, per user key."""
    ts = F.col("event_timestamp")
    return (
        with_device(ev)
        .groupBy(user_key().alias("user_key"), session_id().alias("sid"))
        .agg((F.max(ts) - F.min(ts)).alias("_span"))
        .groupBy("user_key")
        .agg((F.sum("_span").cast("double") / F.lit(MICROS)).alias("total_session_seconds"))
    )


def user_first_touch(ev: DataFrame) -> DataFrame:
    """Earliest event of each user key in the data read, as a timestamp."""
    return (
        with_device(ev)
        .groupBy(user_key().alias("user_key"))
        .agg(F.timestamp_micros(F.min("event_timestamp")).alias("first_touch_timestamp"))
    )


def session_activity_counts(ev: DataFrame) -> DataFrame:
    """Events and page views per (session key, user key)."""
    return ev.groupBy(session_key().alias("session_key"), user_key().alias("user_key")).agg(
        F.count(F.lit(1)).alias("event_cnt"), F.count_if(is_page_view()).alias("pageview_cnt")
    )


def user_distinct_sessions(ev: DataFrame) -> DataFrame:
    """Distinct non-NULL session ids per user key."""
    return (
        with_device(ev)
        .groupBy(user_key().alias("user_key"))
        .agg(F.count_distinct(session_id()).alias("session_cnt"))
    )


def representative_attributes(ev: DataFrame) -> DataFrame:
    """One platform, OS, last-click source and session number per session key."""
    campaign = F.col("session_traffic_source_last_click.manual_campaign")
    return ev.groupBy(session_key().alias("session_key")).agg(
        F.min("platform").alias("platform"),
        F.min(F.col("device.operating_system")).alias("operating_system"),
        F.min(campaign.getField("source")).alias("traffic_source"),
        F.min(campaign.getField("medium")).alias("traffic_medium"),
        F.min(campaign.getField("campaign_name")).alias("traffic_campaign"),
        F.min(event_param_int("ga_session_number")).alias("session_number"),
    )


def rule_counts(rules: Sequence[KpiRule], prefix: str = "", by: str = "metric_suffix") -> list[Column]:
    """``count_if`` of each rule, named ``prefix`` + its suffix (or name)."""
    name, title = F.col("event_name"), event_param_string("page_title")
    return [
        F.count_if(rule_condition(r, name, title)).alias(prefix + (r.metric_suffix if by == "metric_suffix" else r.name))
        for r in rules
    ]


def kpi_counts(ev: DataFrame, rules: Sequence[KpiRule]) -> DataFrame:
    """Rows meeting each KPI rule, per session key."""
    return ev.groupBy(session_key().alias("session_key")).agg(*rule_counts(rules))


def active_user_flag(ev: DataFrame) -> DataFrame:
    """Whether each user key was ever flagged active (NULL if never flagged)."""
    return with_device(ev).groupBy(user_key().alias("user_key")).agg(F.max("is_active_user").alias("is_active_user"))


def engaged_session_flag(ev: DataFrame) -> DataFrame:
    """'Y' when the largest ``session_engaged`` string of the session is '1'."""
    engaged = F.max(event_param_string("session_engaged"))
    return ev.groupBy(session_key().alias("session_key")).agg(
        F.when(engaged == F.lit("1"), F.lit("Y")).otherwise(F.lit("N")).alias("is_engaged_session")
    )


def first_visit_flag(ev: DataFrame) -> DataFrame:
    """Session number and whether it is the device's first session."""
    return (
        ev.groupBy(session_key().alias("session_key"))
        .agg(F.min(event_param_int("ga_session_number")).alias("session_number"))
        .select(
            "session_key",
            "session_number",
            F.when(F.col("session_number") == 1, F.lit("Y")).otherwise(F.lit("N")).alias("is_first_visit_session"),
        )
    )


def session_starts(ev: DataFrame) -> DataFrame:
    """UTC start date and time of day decoded from each session id."""
    return (
        ev.groupBy(session_key().alias("session_key"))
        .agg(F.min(session_id()).alias("_sid"))
        .select(
            "session_key",
            session_start_date(F.col("_sid")).alias("session_start_date"),
            session_start_time(F.col("_sid")).alias("session_start_time"),
        )
    )


def session_page_path(ev: DataFrame) -> DataFrame:
    """Time-ordered page-view URLs (query and fragment cut) per session key.

    The result row of a session holds its whole list, so the list is built
    with ``collect_list`` (partial lists merge across tasks) and sorted once.
    """
    url = strip_url_query(event_param_string("page_location"))
    entry = F.when(is_page_view() & url.isNotNull(), F.struct(F.col("event_timestamp").alias("t"), url.alias("u")))
    return (
        ev.groupBy(session_key().alias("session_key"))
        .agg(F.sort_array(F.collect_list(entry)).alias("_pages"))
        .select(
            "session_key",
            F.transform("_pages", lambda p: p.getField("u")).alias("page_path"),
            F.size("_pages").cast("long").alias("page_views_with_url"),
        )
    )


def landing_second_last_page(ev: DataFrame) -> DataFrame:
    """First, second and last page-view URL of each session key."""
    rows = ev.select(
        session_key().alias("session_key"),
        "event_name",
        "event_timestamp",
        strip_url_query(event_param_string("page_location")).alias("url"),
    )
    ts = F.col("event_timestamp")
    page = F.when(is_page_view() & F.col("url").isNotNull(), F.struct(ts.alias("t"), F.col("url").alias("u")))
    ends = rows.groupBy("session_key").agg(
        F.min(page).getField("u").alias("landing_page_path"),
        F.max(page).getField("u").alias("last_page_path"),
    )
    second = nth_page_url(rows, ["session_key"], 2, "second_page_path")
    return null_safe_left_join(ends, second, ["session_key"]).select(
        "session_key", "landing_page_path", "second_page_path", "last_page_path"
    )


def login_transition_sessions(ev: DataFrame) -> DataFrame:
    """Sessions that hold both logged-in and other rows, with the first login."""
    rows = with_device(ev).select(
        session_key().alias("session_key"),
        "event_timestamp",
        "user_id",
        (login_flag() == F.lit("Y")).alias("_in"),
    )
    per = (
        rows.groupBy("session_key")
        .agg(
            F.min(F.when(F.col("_in"), F.col("event_timestamp"))).alias("first_login_timestamp"),
            F.count_if(~F.col("_in")).alias("_others"),
            F.count_distinct(F.when(F.col("_in"), F.col("user_id"))).alias("login_ids"),
        )
        .where(F.col("first_login_timestamp").isNotNull() & (F.col("_others") > 0))
    )
    before_after = (
        join_spread(rows, per.select("session_key", "first_login_timestamp"), "session_key")
        .groupBy("session_key")
        .agg(
            F.count_if(~F.col("_in") & (F.col("event_timestamp") < F.col("first_login_timestamp"))).alias(
                "anonymous_events_before"
            ),
            F.count_if(F.col("event_timestamp") >= F.col("first_login_timestamp")).alias("events_after"),
        )
    )
    return per.join(before_after, "session_key").select(
        "session_key", "first_login_timestamp", "anonymous_events_before", "events_after", "login_ids"
    )


def event_order(
    ev: DataFrame,
    excluded: Sequence[str],
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Position of each kept event within its session key by time."""
    rows = exclude_auto_events(ev, excluded).select(
        session_key().alias("session_key"), "event_timestamp", "event_name"
    )
    return sequence_within(
        rows, "session_key", ["event_timestamp", "event_name"], hot_key_rows=hot_key_rows, chunk_rows=chunk_rows
    ).select("session_key", "event_timestamp", "event_name", F.col("seq_pos").alias("event_order"))


def page_sequence(
    ev: DataFrame,
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Order, count, dwell, landing and exit flags of page views per session."""
    rows = ev.where(is_page_view()).select(
        session_key().alias("session_key"), "event_timestamp", event_param_string("page_title").alias("page_title")
    )
    seq = sequence_within(
        rows,
        "session_key",
        ["event_timestamp", "page_title"],
        carry=["event_timestamp"],
        count=True,
        hot_key_rows=hot_key_rows,
        chunk_rows=chunk_rows,
    )
    pos, has_next = F.col("seq_pos"), F.col("seq_has_next")
    return seq.select(
        "session_key",
        "event_timestamp",
        "page_title",
        pos.alias("page_order"),
        F.col("seq_count").alias("session_page_count"),
        page_dwell(pos, has_next, F.col("event_timestamp"), F.col("next_event_timestamp")).alias("page_stay_seconds"),
        F.when(pos == 1, F.lit("Y")).otherwise(F.lit("N")).alias("is_landing_page"),
        F.when(~has_next & (pos > 1), F.lit("Y")).otherwise(F.lit("N")).alias("is_last_page"),
    )


def inactivity_sessions(
    ev: DataFrame,
    gap_micros: int = VISIT_GAP_MICROS,
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Visits per device cut at gaps longer than ``gap_micros``, vs tagged ids.

    A visit starts at a device's first row and at each row more than the gap
    after the previous one; the running count of starts numbers the visits.
    Both steps reuse the chunked order, so a device sending a third of all
    rows is still spread over many tasks.
    """
    rows = with_device(ev).select("user_pseudo_id", "event_timestamp", session_id().alias("sid"))
    seq = sequence_within(
        rows,
        "user_pseudo_id",
        ["event_timestamp"],
        carry=["event_timestamp"],
        prev=True,
        hot_key_rows=hot_key_rows,
        chunk_rows=chunk_rows,
    )
    starts = seq.withColumn(
        "_start",
        ~F.col("seq_has_prev") | ((F.col("event_timestamp") - F.col("prev_event_timestamp")) > F.lit(gap_micros)),
    )
    numbered = running_count(starts, "user_pseudo_id", ["event_timestamp"], "_start", "visit_seq")
    return numbered.groupBy("user_pseudo_id", "visit_seq").agg(
        F.min("event_timestamp").alias("visit_start"),
        F.max("event_timestamp").alias("visit_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("sid").alias("tagged_sessions"),
    )
