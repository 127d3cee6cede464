"""Row-level projections: attribute columns, keys, sources, flags, build stamp."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.attributes import bag_int, bag_string, user_property
from clickmart.functions.keys import event_key, funnel_key, page_key, session_key, user_key
from clickmart.functions.rules import login_flag

# Output column -> (bag, key) for the event mart's eighteen attributes.
EVENT_MART_ATTRIBUTES = {
    "page_title": ("event_params", "page_title"),
    "page_location": ("event_params", "page_location"),
    "event_label": ("event_params", "ep_event_Label"),
    "event_button_text": ("event_params", "ep_button_Text"),
    "platform_channel": ("user_properties", "up_platform_Channel"),
    "tab_status": ("user_properties", "ep_tab_Status"),
    "findprod_age": ("user_properties", "ep_findprod_Age"),
    "findprod_gender": ("user_properties", "ep_findprod_Gender"),
    "findprod_persInfo_yn": ("user_properties", "ep_findprod_PersInfoYN"),
    "insu_cvrg_combine": ("user_properties", "ep_insu_CvrgCombine"),
    "insu_grt_amount": ("user_properties", "ep_insu_GrtAmount"),
    "insu_period": ("user_properties", "ep_insu_Period"),
    "insu_pay_period": ("user_properties", "ep_insu_PayPeriod"),
    "insu_smoke_yn": ("user_properties", "ep_insu_SmokeYN"),
    "insu_health_cust_dscnt": ("user_properties", "ep_insu_HealthCustDscnt"),
    "insu_maturity_amount": ("user_properties", "ep_insu_MaturityAmount"),
    "insu_discnt_apply": ("user_properties", "ep_insu_DiscountApply"),
    "insu_prod_type": ("user_properties", "ep_insu_prodType"),
}


def attribute_columns(mapping: Mapping[str, tuple[str, str]]) -> list[Column]:
    """String value of each mapped ``(bag, key)``, named by the mapping's keys."""
    return [bag_string(bag, key).alias(name) for name, (bag, key) in mapping.items()]


def widen_attributes(
    df: DataFrame,
    mapping: Mapping[str, tuple[str, str]],
    keep: tuple[str, ...] = ("event_timestamp", "user_pseudo_id", "event_name"),
) -> DataFrame:
    """One row per event: ``keep`` columns, then one column per mapped key.

    A key found in no row simply gives an all-NULL column.
    """
    return df.select(*keep, *attribute_columns(mapping))


def event_param_values(df: DataFrame, key: str, slot: str = "string") -> DataFrame:
    """One parameter's value per event, next to timestamp, device and name."""
    value = bag_string("event_params", key) if slot == "string" else bag_int("event_params", key)
    return df.select("event_timestamp", "user_pseudo_id", "event_name", value.alias("value"))


def user_property_values(df: DataFrame, key: str) -> DataFrame:
    return df.select("event_timestamp", "user_pseudo_id", "event_name", user_property(key).alias("value"))


def first_touch_source(prefix: str = "first_") -> list[Column]:
    """Device OS and the device's first acquisition source, medium and campaign."""
    return [
        F.col("device.operating_system").alias("operating_system"),
        F.col("traffic_source.source").alias(f"{prefix}source"),
        F.col("traffic_source.medium").alias(f"{prefix}medium"),
        F.col("traffic_source.name").alias(f"{prefix}campaign"),
    ]


def last_click_source(prefix: str = "session_") -> list[Column]:
    """The session's last-click campaign source, medium, campaign, content and term."""
    campaign = F.col("session_traffic_source_last_click.manual_campaign")
    return [
        campaign.getField("source").alias(f"{prefix}source"),
        campaign.getField("medium").alias(f"{prefix}medium"),
        campaign.getField("campaign_name").alias(f"{prefix}campaign"),
        campaign.getField("content").alias(f"{prefix}content"),
        campaign.getField("term").alias(f"{prefix}term"),
    ]


def traffic_source_columns(df: DataFrame) -> DataFrame:
    """Device OS, first-touch acquisition and last-click campaign as plain columns."""
    return df.select("event_timestamp", "user_pseudo_id", *first_touch_source(), *last_click_source())


def event_keys(df: DataFrame) -> DataFrame:
    """User, session, event, page and funnel keys of every event."""
    return df.select(
        "event_timestamp",
        user_key().alias("user_key"),
        session_key().alias("session_key"),
        event_key().alias("event_key"),
        page_key().alias("page_key"),
        funnel_key().alias("funnel_key"),
    )


def login_flags(df: DataFrame) -> DataFrame:
    return df.select("event_timestamp", "user_pseudo_id", "user_id", login_flag().alias("is_login_yn"))


def build_stamp(as_of: dt.date | str | Column | None) -> Column:
    """The build date: a fixed date, a date column, or today when unset."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def stamp_snapshot(df: DataFrame, as_of: dt.date | str | Column | None) -> DataFrame:
    """Append the build date as the last column, ``current_date``."""
    return df.withColumn("current_date", build_stamp(as_of))
