"""People across devices, logins and customer numbers: one view each, and applications left unfinished.

A person is a cluster of ``identity_stitching``.  Events are summed up per
identifier before they meet the clusters, so no raw row takes part in a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.config import MartConfig
from clickmart.functions.attributes import event_param_string
from clickmart.functions.keys import session_id
from clickmart.functions.rules import event_meets, is_page_view
from clickmart.functions.text import funnel_insurance_name
from clickmart.functions.time import MICROS
from clickmart.operators.columns import stamp_snapshot
from clickmart.plans.graphs import identifiers, identity_stitching
from clickmart.plans.marts import funnel_rows, utc_today
from clickmart.plans.tables import config, events
from clickmart.sources.sinks import read_dated_mart, storage_location, write_dated_mart


def identified(ev: DataFrame) -> DataFrame:
    """Events with an identifier, one of theirs in ``node``: all of an event's belong to one person."""
    return ev.withColumn("node", F.coalesce(*identifiers())).where(F.col("node").isNotNull())


def people_of(ev: DataFrame) -> DataFrame:
    return identity_stitching(ev).select("node", F.col("cluster_id").alias("person_id"))


def person_mart(ev: DataFrame, cfg: MartConfig, as_of=None) -> DataFrame:
    """One row per person: identifiers, first touch, activity, time on site and KPI counts.

    Sessions are those of a device, so one in which the visitor logs in counts
    once.  Events without any identifier belong to nobody.
    """
    people = people_of(ev).checkpoint()
    kpis = {f"person_{rule.metric_suffix}": rule for rule in cfg.counted_rules}
    ts, source = F.col("event_timestamp"), F.col("traffic_source")
    touch = F.struct(ts.alias("at"), *(source.getField(c).alias(c) for c in ("source", "medium", "name")))
    per_node = (
        identified(ev)
        .withColumn("sid", session_id())
        .groupBy("node", "user_pseudo_id", "sid")
        .agg(
            F.count(F.lit(1)).alias("person_event_cnt"),
            F.count_if(is_page_view()).alias("person_pageview_cnt"),
            *[F.count_if(event_meets(rule)).alias(name) for name, rule in kpis.items()],
            F.min(touch).alias("touch"),
            F.max(ts).alias("last"),
        )
    )
    counts = ["person_event_cnt", "person_pageview_cnt", *kpis]
    sessions = (
        per_node.join(people, "node")
        .groupBy("person_id", "user_pseudo_id", "sid")
        .agg(*[F.sum(c).alias(c) for c in counts], F.min("touch").alias("touch"), F.max("last").alias("last"))
    )
    whole = F.col("user_pseudo_id").isNotNull() & F.col("sid").isNotNull()
    length = F.when(whole, F.col("last") - F.col("touch.at")).otherwise(0)
    activity = sessions.groupBy("person_id").agg(
        *[F.sum(c).alias(c) for c in counts],
        F.count_if(whole).alias("person_session_cnt"),
        (F.sum(length) / F.lit(MICROS)).alias("person_total_session_time"),
        F.min("touch").alias("touch"),
    )
    kind = {"devices": "d:", "login_ids": "u:", "customer_numbers": "m:"}
    known = people.groupBy("person_id").agg(
        *[F.count_if(F.col("node").startswith(prefix)).alias(name) for name, prefix in kind.items()]
    )
    out = known.join(activity, "person_id").select(
        "person_id",
        *kind,
        F.col("touch.source").alias("traffic_source"),
        F.col("touch.medium").alias("traffic_medium"),
        F.col("touch.name").alias("traffic_campaign"),
        F.timestamp_micros("touch.at").alias("person_first_touch_timestamp"),
        "person_event_cnt",
        "person_pageview_cnt",
        "person_session_cnt",
        "person_total_session_time",
        *kpis,
    )
    return stamp_snapshot(out, as_of if as_of is not None else cfg.as_of)


def abandoned_applications(ev: DataFrame, cfg: MartConfig) -> DataFrame:
    """Applications that a person began and never signed up for, on any device, and how far they got."""
    people = people_of(ev).checkpoint()
    number = lambda c: F.regexp_replace(c, "^0+(?=[0-9])", "")
    # Digits without leading zeros compare as numbers by length, then text.
    reached = F.struct(
        F.length(number("funnel_step")).alias("digits"),
        number("funnel_step").alias("step"),
        F.length(number("funnel_step_detail")).alias("detail_digits"),
        number("funnel_step_detail").alias("detail"),
    )
    per_session = (
        funnel_rows(identified(ev), cfg, ("node",))
        .where(F.col("insurance_name").isNotNull())
        .groupBy("node", "insurance_name", "session_key")
        .agg(F.max(reached).alias("reached"), F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"))
    )
    applied = (
        per_session.join(people, "node")
        .groupBy("person_id", "insurance_name")
        .agg(
            F.max("reached").alias("reached"),
            F.count_distinct("session_key").alias("sessions"),
            F.min("first").alias("first_application"),
            F.max("last").alias("last_application"),
        )
    )
    signed_up = (
        identified(ev)
        .where(event_meets(cfg.rule("purchase")))
        .select("node", funnel_insurance_name(event_param_string("page_title")).alias("insurance_name"))
        .distinct()
        .join(people, "node")
    )
    logins = people.where(F.col("node").startswith("u:")).groupBy("person_id").agg(F.min("node").alias("login"))
    return (
        applied.join(signed_up, ["person_id", "insurance_name"], "left_anti")
        .join(logins, "person_id", "left")
        .select(
            "person_id",
            "insurance_name",
            F.expr("substring(login, 3)").alias("user_id"),
            F.col("reached.step").alias("furthest_step"),
            F.col("reached.detail").alias("furthest_step_detail"),
            "sessions",
            "first_application",
            "last_application",
        )
    )


# ---------------------------------------------------------------- jobs over a folder of tables


def person_mart_job(spark: SparkSession, root: str, as_of: dt.date | None = None, out: str | None = None) -> DataFrame:
    """Build the person mart over ``root``'s export, store it under ``as_of`` and read it back."""
    as_of = as_of or utc_today()
    mart = person_mart(events(spark, root), config(spark, root, as_of), as_of)
    out = out or storage_location(spark, "person_mart", root)
    write_dated_mart(mart, out, as_of)
    return read_dated_mart(spark, out, mart.schema).where(F.col("current_date") == F.lit(as_of))


def abandoned_applications_job(spark: SparkSession, root: str) -> DataFrame:
    """Applications without a sign-up, per person and product."""
    return abandoned_applications(events(spark, root), config(spark, root))
