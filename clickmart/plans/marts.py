"""The six marts: user, session, page, event, funnel and daily funnel.

Each mart is a function of the event DataFrame and a ``MartConfig``.  ``per``
adds grouping columns to every key (the daily backfill passes the shard date,
so one job builds every day's marts at once, each day on its own rows).

Plan shape, per mart:

* funnel -- scan, filter, project; no shuffle.
* event, page -- one shuffle into the ordered-sequence window (hot session
  keys are split, see ``operators.sequence``).
* session -- a partial-then-final aggregate to the mart grain; the second
  page comes from a rank-2 window that Spark limits before its shuffle; the
  session duration is a window over the aggregated rows.
* user -- session spans and first touch are aggregated over all rows per
  ``(user_key, session id)`` then per user, the counts over rows holding a
  session id; the two meet in one join of aggregated tables.

Everything is aggregated before it is joined, so a hot key is combined on
the map side and never reaches a single task whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.config import MartConfig
from clickmart.functions.attributes import event_param_int, event_param_string, has_key, user_property
from clickmart.functions.keys import event_key, funnel_key, page_key, session_id, session_key, user_key
from clickmart.functions.rules import is_page_view, login_flag, rule_condition
from clickmart.functions.text import (
    clean_url_path,
    event_category,
    funnel_insurance_name,
    funnel_step,
    funnel_step_detail,
    funnel_step_name,
    strip_url_query,
    title_levels,
    url_levels,
)
from clickmart.functions.time import page_dwell, session_start_date, session_start_time
from clickmart.operators.columns import EVENT_MART_ATTRIBUTES, attribute_columns, build_stamp
from clickmart.operators.joins import nth_page_url, null_safe_left_join
from clickmart.operators.filters import exclude_auto_events, filter_page_views
from clickmart.operators.sequence import DEFAULT_CHUNK_ROWS, DEFAULT_HOT_KEY_ROWS, sequence_within
from clickmart.sources.events import (
    load_mart_config,
    read_daily_shard,
    read_events,
    table_path,
)
from clickmart.sources.sinks import read_dated_mart, storage_location, write_dated_mart

MICROS = 1e6


def _stamp(df: DataFrame, columns: Sequence[str], as_of) -> DataFrame:
    return df.select(*columns, build_stamp(as_of).alias("current_date"))


# ---------------------------------------------------------------- funnel


FUNNEL_COLUMNS = (
    "funnel_key",
    "user_key",
    "session_key",
    "page_key",
    "event_timestamp",
    "insurance_name",
    "funnel_step",
    "funnel_step_detail",
    "funnel_step_name",
    "event_name",
    "page_title",
)


def funnel_rows(ev: DataFrame, cfg: MartConfig, keep: Sequence[str] = ()) -> DataFrame:
    """Application-page events labelled with product and step (unstamped)."""
    title = event_param_string("page_title")
    rows = ev.select(*keep, "*", title.alias("_title")).where(F.col("_title").like(cfg.funnel_page))
    t = F.col("_title")
    return rows.select(
        *keep,
        funnel_key().alias("funnel_key"),
        user_key().alias("user_key"),
        session_key().alias("session_key"),
        page_key(t).alias("page_key"),
        "event_timestamp",
        funnel_insurance_name(t).alias("insurance_name"),
        funnel_step(t).alias("funnel_step"),
        funnel_step_detail(t).alias("funnel_step_detail"),
        funnel_step_name(t, one_line=True).alias("funnel_step_name"),
        "event_name",
        t.alias("page_title"),
    )


def funnel_mart(ev: DataFrame, cfg: MartConfig, as_of=None, per: Sequence[str] = ()) -> DataFrame:
    """Every event on an application page, with product and application step.

    ``per`` columns are only carried to the build stamp (rows are independent).
    """
    return _stamp(funnel_rows(ev, cfg, per), FUNNEL_COLUMNS, as_of if as_of is not None else cfg.as_of)


def funnel_mart_daily(shard: DataFrame, cfg: MartConfig, as_of=None, per: Sequence[str] = ()) -> DataFrame:
    """The funnel mart over one day's shard (read with ``read_daily_shard``)."""
    return funnel_mart(shard, cfg, as_of, per)


# ---------------------------------------------------------------- event


EVENT_COLUMNS = (
    "event_key",
    "user_key",
    "session_key",
    "event_name",
    "event_timestamp",
    "event_name_1depth",
    "event_order",
    *EVENT_MART_ATTRIBUTES.keys(),
)


def event_mart(
    ev: DataFrame,
    cfg: MartConfig,
    as_of=None,
    per: Sequence[str] = (),
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """One row per non-automatic event with keys, order in session and attributes."""
    rows = exclude_auto_events(ev, cfg.excluded_events).select(
        *per,
        event_key().alias("event_key"),
        user_key().alias("user_key"),
        session_key().alias("session_key"),
        "event_name",
        "event_timestamp",
        event_category(F.col("event_name")).alias("event_name_1depth"),
        *attribute_columns(EVENT_MART_ATTRIBUTES),
    )
    # Ties in time are broken by every output column, so the order is total.
    tiebreak = ["event_name", "user_key", *EVENT_MART_ATTRIBUTES.keys()]
    ordered = sequence_within(
        rows,
        [*per, "session_key"],
        ["event_timestamp", *tiebreak],
        hot_key_rows=hot_key_rows,
        chunk_rows=chunk_rows,
    ).withColumn("event_order", F.col("seq_pos"))
    return _stamp(ordered, EVENT_COLUMNS, as_of if as_of is not None else cfg.as_of)


# ---------------------------------------------------------------- page


PAGE_COLUMNS = (
    "page_key",
    "user_key",
    "session_key",
    "event_timestamp",
    "page_title",
    "page_location",
    "page_path",
    "page_referrer",
    "page_order",
    "page_title_1depth",
    "page_title_2depth",
    "page_title_3depth",
    "page_title_4depth",
    "page_loc_1depth",
    "page_loc_2depth",
    "page_loc_3depth",
    "page_loc_4depth",
    "page_stay_seconds",
    "is_landing_page",
    "is_last_page",
    "session_source",
    "session_medium",
    "session_campaign",
    "session_term",
    "session_content",
    "platform_channel",
)


def page_views_ordered(
    ev: DataFrame,
    per: Sequence[str] = (),
    extra: Sequence[Column] = (),
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Page views with session keys, ordered within the session.

    Adds ``page_order``, ``page_stay_seconds``, ``is_landing_page``,
    ``is_last_page`` and ``seq_has_next``; ties in time are broken by title,
    URL, user key and then the ``extra`` columns.
    """
    rows = filter_page_views(ev).select(
        *per,
        user_key().alias("user_key"),
        session_key().alias("session_key"),
        "event_timestamp",
        event_param_string("page_title").alias("page_title"),
        event_param_string("page_location").alias("page_location"),
        *extra,
    )
    # Ties in time are broken by every other column, so the order is total.
    first = ["page_title", "page_location", "user_key"]
    fixed = (*per, "session_key", "event_timestamp", *first)
    tiebreak = [*first, *[c for c in rows.columns if c not in fixed]]
    seq = sequence_within(
        rows,
        [*per, "session_key"],
        ["event_timestamp", *tiebreak],
        carry=["event_timestamp"],
        hot_key_rows=hot_key_rows,
        chunk_rows=chunk_rows,
    )
    pos, has_next = F.col("seq_pos"), F.col("seq_has_next")
    return seq.select(
        "*",
        pos.alias("page_order"),
        page_dwell(pos, has_next, F.col("event_timestamp"), F.col("next_event_timestamp")).alias(
            "page_stay_seconds"
        ),
        F.when(pos == 1, F.lit("Y")).otherwise(F.lit("N")).alias("is_landing_page"),
        F.when(~has_next & (pos > 1), F.lit("Y")).otherwise(F.lit("N")).alias("is_last_page"),
    )


def page_mart(
    ev: DataFrame,
    cfg: MartConfig,
    as_of=None,
    per: Sequence[str] = (),
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """One row per page view: order, hierarchies, dwell, landing and exit flags."""
    campaign = F.col("session_traffic_source_last_click.manual_campaign")
    extra = [
        page_key().alias("page_key"),
        event_param_string("page_referrer").alias("page_referrer"),
        campaign.getField("source").alias("session_source"),
        campaign.getField("medium").alias("session_medium"),
        campaign.getField("campaign_name").alias("session_campaign"),
        campaign.getField("term").alias("session_term"),
        campaign.getField("content").alias("session_content"),
        user_property("up_platform_Channel").alias("platform_channel"),
    ]
    ordered = page_views_ordered(ev, per, extra, hot_key_rows, chunk_rows)
    # One step after the other: in one expression, each level would parse the whole URL several times.
    parsed = ordered.withColumn("page_path", strip_url_query(F.col("page_location")))
    parsed = parsed.withColumn("_clean", clean_url_path(F.col("page_path")))
    titles = title_levels(F.col("page_title"))
    urls = url_levels(F.col("_clean"))
    out = parsed.select(
        "*",
        *[c.alias(f"page_title_{k}depth") for k, c in enumerate(titles, 1)],
        *[c.alias(f"page_loc_{k}depth") for k, c in enumerate(urls, 1)],
    )
    return _stamp(out, PAGE_COLUMNS, as_of if as_of is not None else cfg.as_of)


# ---------------------------------------------------------------- session


SESSION_GRAIN = ("session_key", "user_key", "client_id", "user_id")


def _kpi_counts(cfg: MartConfig, prefix: str) -> list[Column]:
    name, title = F.col("event_name"), F.col("page_title")
    return [
        F.count_if(rule_condition(r, name, title)).alias(f"{prefix}{r.metric_suffix}")
        for r in cfg.counted_rules
    ]


def _kpi_names(cfg: MartConfig, prefix: str) -> list[str]:
    return [f"{prefix}{r.metric_suffix}" for r in cfg.counted_rules]


def session_rows(ev: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Event rows projected to what the session mart reads."""
    campaign = F.col("session_traffic_source_last_click.manual_campaign")
    return ev.select(
        *per,
        session_key().alias("session_key"),
        user_key().alias("user_key"),
        F.col("user_pseudo_id").alias("client_id"),
        "user_id",
        session_id().alias("sid"),
        event_param_int("ga_session_number").alias("session_number"),
        "platform",
        F.col("device.operating_system").alias("operating_system"),
        campaign.getField("source").alias("traffic_source"),
        campaign.getField("medium").alias("traffic_medium"),
        campaign.getField("campaign_name").alias("traffic_campaign"),
        campaign.getField("term").alias("traffic_term"),
        campaign.getField("content").alias("traffic_content"),
        "event_name",
        event_param_string("page_title").alias("page_title"),
        strip_url_query(event_param_string("page_location")).alias("url"),
        event_param_string("session_engaged").alias("session_engaged"),
        "event_timestamp",
    )


SESSION_COLUMNS_HEAD = (
    "session_key",
    "user_key",
    "client_id",
    "user_id",
    "session_start_date",
    "session_start_time",
    "platform_channel",
    "operating_system",
    "traffic_source",
    "traffic_medium",
    "traffic_campaign",
    "traffic_term",
    "traffic_content",
    "landing_page_path",
    "second_page_path",
    "last_page_path",
    "session_number",
    "session_event_cnt",
    "session_pageview_cnt",
    "session_session_time",
)
SESSION_COLUMNS_TAIL = ("is_first_visit_session", "is_engaged_session", "is_login_yn")


def session_columns(cfg: MartConfig) -> list[str]:
    return [*SESSION_COLUMNS_HEAD, *_kpi_names(cfg, "session_"), *SESSION_COLUMNS_TAIL]


def session_measures(cfg: MartConfig) -> list[Column]:
    """Aggregates of ``session_rows`` that hold for a session, except its pages."""
    ts = F.col("event_timestamp")
    return [
        F.min("sid").alias("_sid"),
        F.min("platform").alias("platform_channel"),
        F.min("operating_system").alias("operating_system"),
        F.min("traffic_source").alias("traffic_source"),
        F.min("traffic_medium").alias("traffic_medium"),
        F.min("traffic_campaign").alias("traffic_campaign"),
        F.min("traffic_term").alias("traffic_term"),
        F.min("traffic_content").alias("traffic_content"),
        F.min("session_number").alias("session_number"),
        F.count(F.lit(1)).alias("session_event_cnt"),
        F.count_if(is_page_view()).alias("session_pageview_cnt"),
        *_kpi_counts(cfg, "session_"),
        F.max("session_engaged").alias("_engaged"),
        F.min(ts).alias("_t0"),
        F.max(ts).alias("_t1"),
    ]


def page_seen() -> Column:
    """Time and URL of a page view, NULL for other events."""
    page = F.struct(F.col("event_timestamp").alias("t"), F.col("url").alias("u"))
    return F.when(is_page_view() & F.col("url").isNotNull(), page)


def session_bounds(measured: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Adds ``_first`` and ``_last``, the earliest and latest event of the whole session key."""
    # Rows without a session have no duration; their login ids spread them over the tasks.
    apart = F.when(F.col("session_key").isNull(), F.col("user_id"))
    sw = Window.partitionBy(*per, "session_key", apart)
    return measured.select("*", F.min("_t0").over(sw).alias("_first"), F.max("_t1").over(sw).alias("_last"))


def finished_sessions(sessions: DataFrame, cfg: MartConfig, as_of) -> DataFrame:
    """The session mart out of measured sessions with their pages and bounds."""
    span = (F.col("_last") - F.col("_first")).cast("double") / F.lit(MICROS)
    out = sessions.select(
        "*",
        session_start_date(F.col("_sid")).alias("session_start_date"),
        session_start_time(F.col("_sid")).alias("session_start_time"),
        F.when(F.col("session_key").isNotNull(), span).alias("session_session_time"),
        F.when(F.col("session_number") == 1, F.lit("Y")).otherwise(F.lit("N")).alias("is_first_visit_session"),
        F.when(F.col("_engaged") == F.lit("1"), F.lit("Y")).otherwise(F.lit("N")).alias("is_engaged_session"),
        login_flag().alias("is_login_yn"),
    )
    return _stamp(out, session_columns(cfg), as_of)


def session_mart(ev: DataFrame, cfg: MartConfig, as_of=None, per: Sequence[str] = ()) -> DataFrame:
    """One row per (session key, user key, device, login id).

    A login part-way through a session gives two rows; counts and pages are
    per row while the duration covers the whole session key.
    """
    rows = session_rows(ev, per)
    grain = [*per, *SESSION_GRAIN]
    main = rows.groupBy(*grain).agg(
        *session_measures(cfg),
        F.min(page_seen()).getField("u").alias("landing_page_path"),
        F.max(page_seen()).getField("u").alias("last_page_path"),
    )
    second = nth_page_url(rows, grain, 2, "second_page_path")
    sessions = session_bounds(null_safe_left_join(main, second, grain), per)
    return finished_sessions(sessions, cfg, as_of if as_of is not None else cfg.as_of)


# ---------------------------------------------------------------- user


USER_GRAIN = ("user_key", "client_id", "user_id", "mid")
USER_COLUMNS_HEAD = (
    "user_key",
    "client_id",
    "user_id",
    "mid",
    "platform_channel",
    "gender",
    "age",
    "operating_system",
    "traffic_source",
    "traffic_medium",
    "traffic_campaign",
    "user_first_touch_timestamp",
    "user_event_cnt",
    "user_pageview_cnt",
    "user_session_cnt",
    "user_total_session_time",
)
USER_COLUMNS_TAIL = ("is_active_user", "is_login_yn")


def user_columns(cfg: MartConfig) -> list[str]:
    return [*USER_COLUMNS_HEAD, *_kpi_names(cfg, "user_"), *USER_COLUMNS_TAIL]


def user_totals(rows: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Per user key over all its rows: summed session spans and first event.

    A span is ``max - min`` timestamp per ``(user_key, session id)``, rows
    without a session id forming one more session; spans are summed in
    microseconds and divided once.
    """
    ts = F.col("event_timestamp")
    return (
        rows.groupBy(*per, "user_key", "sid")
        .agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
        .groupBy(*per, "user_key")
        .agg(
            F.sum(F.col("_hi") - F.col("_lo")).alias("_span_micros"),
            F.min("_lo").alias("_first_micros"),
        )
    )


def user_mart(ev: DataFrame, cfg: MartConfig, as_of=None, per: Sequence[str] = ()) -> DataFrame:
    """One row per (user key, device, login id, customer number).

    Counts cover rows whose ``event_params`` hold a ``ga_session_id`` entry;
    total time and first touch cover every row of the user key.
    """
    rows = ev.select(
        *per,
        user_key().alias("user_key"),
        F.col("user_pseudo_id").alias("client_id"),
        "user_id",
        user_property("up_mid").alias("mid"),
        user_property("up_platform_Channel").alias("platform_channel"),
        user_property("up_gender").alias("gender"),
        user_property("up_age").alias("age"),
        F.col("device.operating_system").alias("operating_system"),
        F.col("traffic_source.source").alias("traffic_source"),
        F.col("traffic_source.medium").alias("traffic_medium"),
        F.col("traffic_source.name").alias("traffic_campaign"),
        has_key("event_params", "ga_session_id").alias("_counted"),
        session_id().alias("sid"),
        "event_timestamp",
        "event_name",
        event_param_string("page_title").alias("page_title"),
        "is_active_user",
    )
    grain = [*per, *USER_GRAIN]
    main = (
        rows.where(F.col("_counted"))
        .groupBy(*grain)
        .agg(
            F.min("platform_channel").alias("platform_channel"),
            F.min("gender").alias("gender"),
            F.min("age").alias("age"),
            F.min("operating_system").alias("operating_system"),
            F.min("traffic_source").alias("traffic_source"),
            F.min("traffic_medium").alias("traffic_medium"),
            F.min("traffic_campaign").alias("traffic_campaign"),
            F.count(F.lit(1)).alias("user_event_cnt"),
            F.count_if(is_page_view()).alias("user_pageview_cnt"),
            F.count_distinct("sid").alias("user_session_cnt"),
            *_kpi_counts(cfg, "user_"),
            F.max("is_active_user").alias("is_active_user"),
        )
    )
    # A NULL user key matches no total: its time is 0 and its first touch NULL.
    joined = main.join(user_totals(rows, per), [*per, "user_key"], "left")
    out = joined.select(
        "*",
        F.timestamp_micros(F.col("_first_micros")).alias("user_first_touch_timestamp"),
        F.coalesce(F.col("_span_micros").cast("double") / F.lit(MICROS), F.lit(0.0)).alias(
            "user_total_session_time"
        ),
        login_flag().alias("is_login_yn"),
    )
    return _stamp(out, user_columns(cfg), as_of if as_of is not None else cfg.as_of)


MARTS = {
    "user": user_mart,
    "session": session_mart,
    "page": page_mart,
    "event": event_mart,
    "funnel": funnel_mart,
}


# ---------------------------------------------------------------- jobs over a folder of tables


def utc_today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def latest_shard(ev: DataFrame) -> str | None:
    """The newest shard date of the export (one aggregated value)."""
    return ev.agg(F.max("event_date")).first()[0]


def _store_and_read(spark: SparkSession, df: DataFrame, out: str, as_of: dt.date) -> DataFrame:
    write_dated_mart(df, out, as_of)
    return read_dated_mart(spark, out, df.schema).where(F.col("current_date") == F.lit(as_of))


def _mart_job(name: str, spark: SparkSession, root: str, as_of: dt.date | None, out: str | None) -> DataFrame:
    as_of = as_of or utc_today()
    cfg = load_mart_config(spark, root, as_of)
    ev = read_events(spark, table_path(root, "web_events"))
    out = out or storage_location(spark, f"{name}_mart", root)
    return _store_and_read(spark, MARTS[name](ev, cfg), out, as_of)


def user_mart_job(spark: SparkSession, root: str, as_of: dt.date | None = None, out: str | None = None) -> DataFrame:
    """Build the user mart over ``root``'s export, store it under ``as_of`` and read it back."""
    return _mart_job("user", spark, root, as_of, out)


def session_mart_job(spark: SparkSession, root: str, as_of: dt.date | None = None, out: str | None = None) -> DataFrame:
    """Build the session mart over ``root``'s export, store it under ``as_of`` and read it back."""
    return _mart_job("session", spark, root, as_of, out)


def page_mart_job(spark: SparkSession, root: str, as_of: dt.date | None = None, out: str | None = None) -> DataFrame:
    """Build the page mart over ``root``'s export, store it under ``as_of`` and read it back."""
    return _mart_job("page", spark, root, as_of, out)


def event_mart_job(spark: SparkSession, root: str, as_of: dt.date | None = None, out: str | None = None) -> DataFrame:
    """Build the event mart over ``root``'s export, store it under ``as_of`` and read it back."""
    return _mart_job("event", spark, root, as_of, out)


def funnel_mart_job(spark: SparkSession, root: str, as_of: dt.date | None = None, out: str | None = None) -> DataFrame:
    """Build the funnel mart over ``root``'s export, store it under ``as_of`` and read it back."""
    return _mart_job("funnel", spark, root, as_of, out)


def funnel_mart_daily_job(
    spark: SparkSession,
    root: str,
    day: str | None = None,
    as_of: dt.date | None = None,
    out: str | None = None,
) -> DataFrame:
    """The funnel mart over one shard, by default the newest shard of the export.

    Only shard ``day`` is read (a pushed-down equality on ``event_date``).
    """
    as_of = as_of or utc_today()
    cfg = load_mart_config(spark, root, as_of)
    path = table_path(root, "web_events")
    day = day or latest_shard(read_events(spark, path))
    if day is None:
        raise ValueError("the export holds no rows")
    shard = read_daily_shard(spark, path, day)
    out = out or storage_location(spark, f"funnel_mart_daily-{day}", root)
    return _store_and_read(spark, funnel_mart_daily(shard, cfg), out, as_of)
