"""Row-level jobs: one output row per event (or per bag entry).

Lookups, keys, flags and filters; each is a scan and a projection with no
shuffle, and filters on top-level columns are pushed to the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from clickmart.functions.attributes import event_param_string
from clickmart.operators import columns, filters
from clickmart.plans.tables import config, events

# Output column -> (bag, key): a profile-oriented selection of attributes.
PROFILE_ATTRIBUTES = {
    "page_title": ("event_params", "page_title"),
    "page_location": ("event_params", "page_location"),
    "event_label": ("event_params", "ep_event_Label"),
    "event_button_text": ("event_params", "ep_button_Text"),
    "platform_channel": ("user_properties", "up_platform_Channel"),
    "age": ("user_properties", "up_age"),
    "gender": ("user_properties", "up_gender"),
    "mid": ("user_properties", "up_mid"),
    "insu_prod_type": ("user_properties", "ep_insu_prodType"),
}

EXPORT_HEAD = ("event_date", "event_timestamp", "user_pseudo_id", "event_name")


def event_param_string_job(spark: SparkSession, root: str, key: str = "page_title") -> DataFrame:
    """String value of event parameter ``key`` for every event."""
    return columns.event_param_values(events(spark, root), key, "string")


def event_param_int_job(spark: SparkSession, root: str, key: str = "ga_session_id") -> DataFrame:
    """Integer value of event parameter ``key`` for every event."""
    return columns.event_param_values(events(spark, root), key, "int")


def user_property_job(spark: SparkSession, root: str, key: str = "up_mid") -> DataFrame:
    """String value of user property ``key`` for every event."""
    return columns.user_property_values(events(spark, root), key)


def event_attribute_columns_job(
    spark: SparkSession, root: str, mapping: Mapping[str, tuple[str, str]] = PROFILE_ATTRIBUTES
) -> DataFrame:
    """Mapped attribute keys of both bags as named columns, one row per event."""
    return columns.widen_attributes(events(spark, root), mapping)


def traffic_source_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Device OS, first-touch source and last-click campaign of every event."""
    return columns.traffic_source_columns(events(spark, root))


def event_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """The keys that link the marts, for every event."""
    return columns.event_keys(events(spark, root))


def login_flag_job(spark: SparkSession, root: str) -> DataFrame:
    """Logged-in flag of every event."""
    return columns.login_flags(events(spark, root))


def filter_page_views_job(spark: SparkSession, root: str) -> DataFrame:
    """Page-view events of the export."""
    return filters.filter_page_views(events(spark, root)).select(*EXPORT_HEAD)


def exclude_auto_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Events that are neither automatically collected nor nameless."""
    cfg = config(spark, root)
    return filters.exclude_auto_events(events(spark, root), cfg.excluded_events).select(*EXPORT_HEAD)


def filter_funnel_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Events of any type on an application-in-progress page."""
    cfg = config(spark, root)
    return filters.filter_funnel_pages(events(spark, root), cfg.funnel_page).select(
        "event_timestamp", "user_pseudo_id", "event_name", event_param_string("page_title").alias("page_title")
    )


def unnest_session_params_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per ``ga_session_id`` entry of every event's parameters."""
    return filters.unnest_session_params(events(spark, root))
