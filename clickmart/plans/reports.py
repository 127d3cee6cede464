"""Reports over the export: daily dashboards, attribution, pages, funnels, cohorts.

Rules come from the KPI config (``kpi_rules``) by name: ``calculator``,
``purchase``, ``detail_click``, ``detail_view``, ``counsel`` and the funnel
page pattern.  Distinct counts over several columns are staged: a first
aggregate to the finest needed grain (partial aggregation, small output),
then a second over that, instead of expanding every input row per distinct
column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.config import MartConfig
from clickmart.functions.attributes import event_param_int, event_param_string
from clickmart.functions.keys import session_id, session_key, user_key
from clickmart.functions.rules import event_meets, is_page_view, login_flag
from clickmart.functions.text import funnel_insurance_name, strip_url_query, unicode_trim
from clickmart.functions.time import KOREA_OFFSET_MICROS, MICROS, utc_day
from clickmart.operators.aggregates import with_device
from clickmart.operators.joins import join_spread
from clickmart.operators.sequence import DEFAULT_CHUNK_ROWS, DEFAULT_HOT_KEY_ROWS, sequence_within
from clickmart.plans.marts import funnel_rows
from clickmart.plans.tables import config, events


def _meets(cfg: MartConfig, rule: str) -> Column:
    return event_meets(cfg.rule(rule))


def _ratio(num: str, den: str) -> Column:
    return (F.col(num).cast("double") / F.col(den)).alias(f"{num}_rate")


# ---------------------------------------------------------------- daily dashboard


def daily_kpi_summary(ev: DataFrame, cfg: MartConfig) -> DataFrame:
    """Events, page views, devices, sessions, logged-in users and KPIs per UTC day."""
    sid = session_id()
    rows = ev.select(
        utc_day(F.col("event_timestamp")).alias("day"),
        "event_name",
        "user_pseudo_id",
        F.when(F.col("user_pseudo_id").isNotNull() & sid.isNotNull(), F.struct(F.col("user_pseudo_id"), sid)).alias(
            "_session"
        ),
        F.when(login_flag() == F.lit("Y"), F.col("user_id")).alias("_login"),
        *[_meets(cfg, r.name).alias(f"_k_{r.name}") for r in cfg.counted_rules],
    )
    # Distinct counts repeat their input per count, so rows are first summed up per visitor.
    kpis = [r.name for r in cfg.counted_rules]
    visitors = rows.groupBy("day", "user_pseudo_id", "_session", "_login").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_page_view()).alias("page_views"),
        *[F.count_if(F.col(f"_k_{name}")).alias(name) for name in kpis],
    )
    return visitors.groupBy("day").agg(
        F.sum("events").alias("events"),
        F.sum("page_views").alias("page_views"),
        F.count_distinct("user_pseudo_id").alias("devices"),
        F.count_distinct("_session").alias("sessions"),
        F.count_distinct("_login").alias("logged_in_users"),
        *[F.sum(name).alias(name) for name in kpis],
    )


def hourly_traffic_profile(ev: DataFrame) -> DataFrame:
    """Events, page views and devices by Korea-time weekday (1 = Monday) and hour."""
    local = F.col("event_timestamp") + F.lit(KOREA_OFFSET_MICROS)
    day = utc_day(local)
    counts = (
        ev.select(
            (F.weekday(day) + 1).cast("int").alias("weekday"),
            F.floor(F.pmod(local, F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int").alias("hour"),
            "event_name",
            "user_pseudo_id",
        )
        .groupBy("weekday", "hour")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(is_page_view()).alias("page_views"),
            F.count_distinct("user_pseudo_id").alias("devices"),
        )
    )
    # At most 168 aggregated rows, so a global window is cheap here.
    return counts.withColumn(
        "share_of_events", F.col("events").cast("double") / F.sum("events").over(Window.partitionBy())
    )


def new_vs_returning_daily(ev: DataFrame) -> DataFrame:
    """New and returning sessions, and devices with a new session, per start date."""
    sid = session_id()
    sessions = (
        ev.where(F.col("user_pseudo_id").isNotNull() & sid.isNotNull())
        .groupBy("user_pseudo_id", sid.alias("sid"))
        .agg(F.max(F.coalesce(event_param_int("ga_session_number") == 1, F.lit(False))).alias("_new"))
    )
    return sessions.groupBy(
        F.date_from_unix_date(F.floor(F.col("sid") / 86400).cast("int")).alias("start_date")
    ).agg(
        F.count_if(F.col("_new")).alias("new_sessions"),
        F.count_if(~F.col("_new")).alias("returning_sessions"),
        F.count_distinct(F.when(F.col("_new"), F.col("user_pseudo_id"))).alias("new_devices"),
    )


def top_pages_daily(ev: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most viewed titles of each UTC day (ties by title, code point order)."""
    title = event_param_string("page_title")
    views = (
        ev.where(is_page_view() & title.isNotNull())
        .groupBy(utc_day(F.col("event_timestamp")).alias("day"), title.alias("page_title"))
        .agg(F.count(F.lit(1)).alias("views"))
    )
    w = Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("page_title"))
    return (
        views.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("day", "rank", "page_title", "views")
    )


def top_devices_by_events(ev: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` devices by rows, with share of all rows, sessions and active days."""
    per_day = (
        with_device(ev)
        .groupBy("user_pseudo_id", utc_day(F.col("event_timestamp")).alias("_day"), session_id().alias("_sid"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    devices = per_day.groupBy("user_pseudo_id").agg(
        F.sum("_n").alias("events"),
        F.count_distinct("_sid").alias("sessions"),
        F.count_distinct("_day").alias("active_days"),
    )
    total = ev.count()
    ranked = devices.orderBy(F.col("events").desc(), F.col("user_pseudo_id")).limit(top)
    w = Window.partitionBy().orderBy(F.col("events").desc(), F.col("user_pseudo_id"))
    # ``limit`` keeps a top-k per task then merges, so the window sees ``top`` rows.
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "user_pseudo_id",
        "events",
        (F.col("events").cast("double") / F.lit(total)).alias("share"),
        "sessions",
        "active_days",
    )


# ---------------------------------------------------------------- attribution


def channel_performance(ev: DataFrame, cfg: MartConfig) -> DataFrame:
    """Sessions, purchases and conversion per last-click (source, medium)."""
    campaign = F.col("session_traffic_source_last_click.manual_campaign")
    per_session = (
        with_device(ev)
        .groupBy(
            campaign.getField("source").alias("source"),
            campaign.getField("medium").alias("medium"),
            session_key().alias("session_key"),
        )
        .agg(F.count_if(_meets(cfg, "purchase")).alias("_purchases"))
    )
    return (
        per_session.groupBy("source", "medium")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("_purchases").alias("purchases"),
            F.count_if(F.col("_purchases") > 0).alias("converting_sessions"),
        )
        .withColumn("conversion_rate", F.col("converting_sessions").cast("double") / F.col("sessions"))
    )


def first_touch_attribution(ev: DataFrame, cfg: MartConfig) -> DataFrame:
    """Devices, user keys and purchases per first-touch (source, medium, campaign)."""
    touch = [
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.name").alias("campaign"),
    ]
    per_user = (
        with_device(ev)
        .groupBy(*touch, "user_pseudo_id", user_key().alias("user_key"))
        .agg(F.count_if(_meets(cfg, "purchase")).alias("_purchases"))
    )
    return per_user.groupBy("source", "medium", "campaign").agg(
        F.count_distinct("user_pseudo_id").alias("devices"),
        F.count_distinct("user_key").alias("user_keys"),
        F.sum("_purchases").alias("purchases"),
        F.count_distinct(F.when(F.col("_purchases") > 0, F.col("user_pseudo_id"))).alias("purchasing_devices"),
    )


# ---------------------------------------------------------------- pages


def landing_page_report(ev: DataFrame) -> DataFrame:
    """Sessions, single-page bounces and bounce rate per landing page URL."""
    url = strip_url_query(event_param_string("page_location"))
    page = F.when(is_page_view() & url.isNotNull(), F.struct(F.col("event_timestamp").alias("t"), url.alias("u")))
    sessions = (
        with_device(ev)
        .groupBy(session_key().alias("session_key"))
        .agg(F.min(page).getField("u").alias("landing_page_path"), F.count_if(is_page_view()).alias("_views"))
        .where(F.col("landing_page_path").isNotNull())
    )
    return (
        sessions.groupBy("landing_page_path")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("_views") == 1).alias("bounces"))
        .withColumn("bounce_rate", F.col("bounces").cast("double") / F.col("sessions"))
    )


def _ordered_page_views(
    ev: DataFrame, title: Column, hot_key_rows: int | None, chunk_rows: int, with_device_only: bool = False
) -> DataFrame:
    rows = (with_device(ev) if with_device_only else ev).where(is_page_view())
    rows = rows.select(session_key().alias("session_key"), "event_timestamp", title.alias("page_title"))
    return sequence_within(
        rows,
        "session_key",
        ["event_timestamp", "page_title"],
        carry=["event_timestamp", "page_title"],
        hot_key_rows=hot_key_rows,
        chunk_rows=chunk_rows,
    )


def exit_page_report(
    ev: DataFrame, hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Page views, exits and exit rate per title (exit: last view of a multi-page session)."""
    seq = _ordered_page_views(ev, event_param_string("page_title"), hot_key_rows, chunk_rows)
    exit_ = ~F.col("seq_has_next") & (F.col("seq_pos") > 1)
    return (
        seq.groupBy("page_title")
        .agg(F.count(F.lit(1)).alias("views"), F.count_if(exit_).alias("exits"))
        .withColumn("exit_rate", F.col("exits").cast("double") / F.col("views"))
    )


def page_dwell_stats(
    ev: DataFrame, hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Mean and longest dwell per title over views followed by another view."""
    seq = _ordered_page_views(ev, event_param_string("page_title"), hot_key_rows, chunk_rows)
    dwell = (F.col("next_event_timestamp") - F.col("event_timestamp")).cast("double") / F.lit(MICROS)
    return (
        seq.where(F.col("seq_has_next"))
        .groupBy("page_title")
        .agg(
            F.count(F.lit(1)).alias("timed_views"),
            F.avg(dwell).alias("avg_stay_seconds"),
            F.max(dwell).alias("max_stay_seconds"),
        )
    )


def page_transitions(
    ev: DataFrame, hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Moves between consecutive trimmed page titles within sessions."""
    title = unicode_trim(event_param_string("page_title"))
    seq = _ordered_page_views(ev, title, hot_key_rows, chunk_rows, with_device_only=True)
    moves = seq.where(
        F.col("seq_has_next") & F.col("page_title").isNotNull() & F.col("next_page_title").isNotNull()
    ).select(F.col("page_title").alias("from_title"), F.col("next_page_title").alias("to_title"), "session_key")
    per_session = moves.groupBy("from_title", "to_title", "session_key").agg(F.count(F.lit(1)).alias("_n"))
    return per_session.groupBy("from_title", "to_title").agg(
        F.sum("_n").alias("transitions"), F.count(F.lit(1)).alias("sessions")
    )


def product_interest(ev: DataFrame, cfg: MartConfig) -> DataFrame:
    """Detail views, calculator uses, application events, sign-ups and sessions per product."""
    title = event_param_string("page_title")
    funnel = F.coalesce(title.like(cfg.funnel_page), F.lit(False))
    rows = ev.select(
        funnel_insurance_name(title).alias("product"),
        session_key().alias("session_key"),
        _meets(cfg, "detail_view").alias("_detail"),
        _meets(cfg, "calculator").alias("_calc"),
        funnel.alias("_app"),
        _meets(cfg, "purchase").alias("_signup"),
    ).where(F.col("product").isNotNull() & (F.col("product") != F.lit("")))
    per_session = rows.groupBy("product", "session_key").agg(
        F.count_if("_detail").alias("_d"),
        F.count_if("_calc").alias("_c"),
        F.count_if("_app").alias("_a"),
        F.count_if("_signup").alias("_s"),
    )
    return per_session.groupBy("product").agg(
        F.sum("_d").alias("detail_views"),
        F.sum("_c").alias("calculator_events"),
        F.sum("_a").alias("application_events"),
        F.sum("_s").alias("signups"),
        F.count(F.col("session_key")).alias("sessions"),
    )


# ---------------------------------------------------------------- funnels


def _funnel_sessions(ev: DataFrame, cfg: MartConfig) -> DataFrame:
    return funnel_rows(ev, cfg).where(F.col("session_key").isNotNull() & F.col("insurance_name").isNotNull())


def funnel_step_conversion(ev: DataFrame, cfg: MartConfig) -> DataFrame:
    """Sessions and user keys reaching each step, and their share of the product."""
    rows = _funnel_sessions(ev, cfg)
    at_step = rows.groupBy("insurance_name", "funnel_step").agg(
        F.count_distinct("session_key").alias("sessions"), F.count_distinct("user_key").alias("user_keys")
    )
    per_product = rows.groupBy("insurance_name").agg(F.count_distinct("session_key").alias("_product_sessions"))
    return at_step.join(per_product, "insurance_name").select(
        "insurance_name",
        "funnel_step",
        "sessions",
        "user_keys",
        (F.col("sessions").cast("double") / F.col("_product_sessions")).alias("share_of_product"),
    )


def funnel_drop_off(ev: DataFrame, cfg: MartConfig) -> DataFrame:
    """Application sessions by highest step reached, and how many signed up."""
    reached = _funnel_sessions(ev, cfg).groupBy("session_key", "insurance_name").agg(
        F.max(F.struct(F.col("funnel_step").try_cast("long").alias("n"), F.col("funnel_step").alias("s")))
        .getField("s")
        .alias("last_step")
    )
    title = event_param_string("page_title")
    signed = (
        ev.where(_meets(cfg, "purchase"))
        .select(session_key().alias("session_key"), funnel_insurance_name(title).alias("insurance_name"))
        .where(F.col("session_key").isNotNull() & F.col("insurance_name").isNotNull())
        .distinct()
        .withColumn("_done", F.lit(True))
    )
    return (
        reached.join(signed, ["session_key", "insurance_name"], "left")
        .groupBy("insurance_name", "last_step")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.coalesce(F.col("_done"), F.lit(False))).alias("completed_sessions"),
        )
    )


def funnel_step_timing(ev: DataFrame, cfg: MartConfig) -> DataFrame:
    """Mean and longest time from entering a product's application to each step."""
    rows = _funnel_sessions(ev, cfg)
    first = rows.groupBy("session_key", "insurance_name", "funnel_step", "funnel_step_detail").agg(
        F.min("event_timestamp").alias("_reach")
    )
    entry = first.groupBy("session_key", "insurance_name").agg(F.min("_reach").alias("_entry"))
    seconds = (F.col("_reach") - F.col("_entry")).cast("double") / F.lit(MICROS)
    return (
        first.join(entry, ["session_key", "insurance_name"])
        .groupBy("insurance_name", "funnel_step", "funnel_step_detail")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.avg(seconds).alias("avg_seconds_from_entry"),
            F.max(seconds).alias("max_seconds_from_entry"),
        )
    )


def calc_to_purchase_time(ev: DataFrame, cfg: MartConfig) -> DataFrame:
    """Time from each user key's first calculation to its first sign-up after it."""
    rows = with_device(ev).select(
        user_key().alias("user_key"),
        "event_timestamp",
        session_id().alias("sid"),
        _meets(cfg, "calculator").alias("_calc"),
        _meets(cfg, "purchase").alias("_signup"),
    )
    first_calc = rows.where("_calc").groupBy("user_key").agg(F.min("event_timestamp").alias("first_calc"))
    first_signup = (
        join_spread(rows.where("_signup"), first_calc, "user_key")
        .where(F.col("event_timestamp") >= F.col("first_calc"))
        .groupBy("user_key", "first_calc")
        .agg(F.min("event_timestamp").alias("first_signup"))
    )
    between = (
        join_spread(rows, first_signup, "user_key")
        .where(F.col("event_timestamp").between(F.col("first_calc"), F.col("first_signup")))
        .groupBy("user_key")
        .agg(F.count_distinct("sid").alias("sessions_between"))
    )
    return first_signup.join(between, "user_key", "left").select(
        "user_key",
        "first_calc",
        "first_signup",
        ((F.col("first_signup") - F.col("first_calc")).cast("double") / F.lit(MICROS)).alias("seconds"),
        F.coalesce(F.col("sessions_between"), F.lit(0)).cast("long").alias("sessions_between"),
    )


def funnel_step_conversion_daily(ev: DataFrame, cfg: MartConfig) -> DataFrame:
    """Sessions reaching each application step per product and UTC day of the event.

    ``share_of_product`` divides by the product's application sessions that
    day, so a funnel can be watched over time.
    """
    rows = _funnel_sessions(ev, cfg).withColumn("day", utc_day(F.col("event_timestamp")))
    at_step = (
        rows.groupBy("day", "insurance_name", "funnel_step", "session_key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("day", "insurance_name", "funnel_step")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    per_product = (
        rows.groupBy("day", "insurance_name", "session_key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("day", "insurance_name")
        .agg(F.count(F.lit(1)).alias("_product_sessions"))
    )
    return at_step.join(per_product, ["day", "insurance_name"]).select(
        "day",
        "insurance_name",
        "funnel_step",
        "sessions",
        (F.col("sessions").cast("double") / F.col("_product_sessions")).alias("share_of_product"),
    )


def campaign_funnel_report(ev: DataFrame, cfg: MartConfig) -> DataFrame:
    """Per last-click (source, medium): sessions, application sessions and sign-up sessions.

    A session counts under every channel its rows carry; application means a
    row on an application-in-progress page, sign-up a row meeting the
    purchase rule.
    """
    campaign = F.col("session_traffic_source_last_click.manual_campaign")
    title = event_param_string("page_title")
    per_session = (
        with_device(ev)
        .groupBy(
            campaign.getField("source").alias("source"),
            campaign.getField("medium").alias("medium"),
            session_key().alias("session_key"),
        )
        .agg(
            F.max(F.coalesce(title.like(cfg.funnel_page), F.lit(False))).alias("_applied"),
            F.max(_meets(cfg, "purchase")).alias("_signed"),
        )
    )
    return (
        per_session.groupBy("source", "medium")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if("_applied").alias("application_sessions"),
            F.count_if("_signed").alias("signup_sessions"),
        )
        .select(
            "source",
            "medium",
            "sessions",
            "application_sessions",
            "signup_sessions",
            (F.col("application_sessions").cast("double") / F.col("sessions")).alias("application_rate"),
            (F.col("signup_sessions").cast("double") / F.col("sessions")).alias("signup_rate"),
        )
    )


# ---------------------------------------------------------------- cohorts


def user_retention_cohorts(ev: DataFrame) -> DataFrame:
    """Devices by week of first event, counted in each later week they return."""
    day = utc_day(F.col("event_timestamp"))
    week = F.date_sub(day, F.weekday(day))
    active = with_device(ev).groupBy("user_pseudo_id", week.alias("week")).agg(F.count(F.lit(1)).alias("_n"))
    cohort = active.groupBy("user_pseudo_id").agg(F.min("week").alias("cohort_week"))
    weeks = active.join(cohort, "user_pseudo_id").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"), "user_pseudo_id"
    )
    counts = weeks.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("devices"))
    sizes = counts.where(F.col("week_offset") == 0).select("cohort_week", F.col("devices").alias("cohort_size"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week",
        "week_offset",
        "devices",
        "cohort_size",
        (F.col("devices").cast("double") / F.col("cohort_size")).alias("retention"),
    )


# ---------------------------------------------------------------- jobs over a folder of tables


def daily_kpi_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily dashboard of traffic and KPI counts."""
    return daily_kpi_summary(events(spark, root), config(spark, root))


def hourly_traffic_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Traffic by Korea-time weekday and hour."""
    return hourly_traffic_profile(events(spark, root))


def new_vs_returning_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """New and returning sessions per start date."""
    return new_vs_returning_daily(events(spark, root))


def top_pages_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten most viewed titles per UTC day."""
    return top_pages_daily(events(spark, root))


def top_devices_by_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Twenty busiest devices."""
    return top_devices_by_events(events(spark, root))


def channel_performance_job(spark: SparkSession, root: str) -> DataFrame:
    """Conversion per last-click source and medium."""
    return channel_performance(events(spark, root), config(spark, root))


def first_touch_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Devices, users and purchases per first-touch acquisition."""
    return first_touch_attribution(events(spark, root), config(spark, root))


def landing_page_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Bounce rate per landing page."""
    return landing_page_report(events(spark, root))


def exit_page_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Exit rate per page title."""
    return exit_page_report(events(spark, root))


def page_dwell_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Dwell statistics per page title."""
    return page_dwell_stats(events(spark, root))


def page_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    """Title-to-title moves within sessions."""
    return page_transitions(events(spark, root))


def product_interest_job(spark: SparkSession, root: str) -> DataFrame:
    """Interest per insurance product."""
    return product_interest(events(spark, root), config(spark, root))


def funnel_step_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    """Sessions reaching each application step per product."""
    return funnel_step_conversion(events(spark, root), config(spark, root))


def funnel_drop_off_job(spark: SparkSession, root: str) -> DataFrame:
    """Highest application step reached per session, and sign-ups."""
    return funnel_drop_off(events(spark, root), config(spark, root))


def funnel_step_timing_job(spark: SparkSession, root: str) -> DataFrame:
    """Time from entering an application to each step."""
    return funnel_step_timing(events(spark, root), config(spark, root))


def calc_to_purchase_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Time from first premium calculation to sign-up per user key."""
    return calc_to_purchase_time(events(spark, root), config(spark, root))


def user_retention_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekly device retention cohorts."""
    return user_retention_cohorts(events(spark, root))


def funnel_step_conversion_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Step reach per product and day."""
    return funnel_step_conversion_daily(events(spark, root), config(spark, root))


def campaign_funnel_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Application and sign-up sessions per last-click channel."""
    return campaign_funnel_report(events(spark, root), config(spark, root))
