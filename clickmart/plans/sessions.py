"""Session and user jobs: per-key aggregates and ordered page and event sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators import aggregates as agg
from clickmart.plans.tables import config, events


def session_duration_job(spark: SparkSession, root: str) -> DataFrame:
    """First-to-last event span of every session key."""
    return agg.session_duration(events(spark, root))


def user_total_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Total time on site per user key: the sum of its session spans."""
    return agg.user_total_time(events(spark, root))


def user_first_touch_job(spark: SparkSession, root: str) -> DataFrame:
    """Earliest event of each user key in the data read."""
    return agg.user_first_touch(events(spark, root))


def session_activity_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Events and page views per session and user key."""
    return agg.session_activity_counts(events(spark, root))


def user_distinct_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions per user key."""
    return agg.user_distinct_sessions(events(spark, root))


def representative_attributes_job(spark: SparkSession, root: str) -> DataFrame:
    """One platform, OS, source and session number per session key."""
    return agg.representative_attributes(events(spark, root))


def kpi_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """The configured conversion counts per session key."""
    return agg.kpi_counts(events(spark, root), config(spark, root).counted_rules)


def active_user_flag_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether each user key was ever flagged active."""
    return agg.active_user_flag(events(spark, root))


def engaged_session_flag_job(spark: SparkSession, root: str) -> DataFrame:
    """Engaged-session flag per session key."""
    return agg.engaged_session_flag(events(spark, root))


def first_visit_flag_job(spark: SparkSession, root: str) -> DataFrame:
    """First-visit flag per session key."""
    return agg.first_visit_flag(events(spark, root))


def session_start_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Start date and time of day of every session key, from its id."""
    return agg.session_starts(events(spark, root))


def event_order_job(spark: SparkSession, root: str) -> DataFrame:
    """Position of each non-automatic event within its session."""
    return agg.event_order(events(spark, root), config(spark, root).excluded_events)


def page_sequence_job(spark: SparkSession, root: str) -> DataFrame:
    """Order, dwell, landing and exit flags of every page view."""
    return agg.page_sequence(events(spark, root))


def session_page_path_job(spark: SparkSession, root: str) -> DataFrame:
    """Time-ordered page URLs of every session key."""
    return agg.session_page_path(events(spark, root))


def landing_second_last_page_job(spark: SparkSession, root: str) -> DataFrame:
    """Landing, second and last page URL of every session key."""
    return agg.landing_second_last_page(events(spark, root))


def login_transition_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with a login part-way, and when it happened."""
    return agg.login_transition_sessions(events(spark, root))


def inactivity_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """Visits per device by a 30-minute inactivity gap, against tagged session ids."""
    return agg.inactivity_sessions(events(spark, root))
