"""Approximate queries with bounded memory: distinct users, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.attributes import event_param_string
from clickmart.functions.keys import session_key, user_key
from clickmart.functions.rules import is_page_view
from clickmart.functions.time import MICROS, utc_day
from clickmart.plans.tables import events

# HLL sketch size: 2^14 registers, about 0.8% standard error.
HLL_LG_K = 14


def daily_user_sketches(ev: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One mergeable HLL sketch of devices and of user keys per UTC day.

    Sketches of any set of days merge with ``hll_union_agg``, so a long date
    range never needs the raw rows again.
    """
    return (
        ev.where(F.col("user_pseudo_id").isNotNull())
        .groupBy(utc_day(F.col("event_timestamp")).alias("day"))
        .agg(
            F.hll_sketch_agg("user_pseudo_id", lg_k).alias("device_sketch"),
            F.hll_sketch_agg(user_key(), lg_k).alias("user_key_sketch"),
        )
    )


def approx_daily_users(ev: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct devices and user keys per UTC day."""
    return daily_user_sketches(ev, lg_k).select(
        "day",
        F.hll_sketch_estimate("device_sketch").cast("double").alias("devices"),
        F.hll_sketch_estimate("user_key_sketch").cast("double").alias("user_keys"),
    )


def approx_session_duration_quantiles(ev: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact session count and approximate p50, p90, p99 of session length per platform.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is
    at most ``1 / accuracy`` of the sessions.
    """
    ts = F.col("event_timestamp")
    lengths = (
        ev.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("platform", session_key().alias("session_key"))
        .agg(((F.max(ts) - F.min(ts)).cast("double") / F.lit(MICROS)).alias("length"))
    )
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return (
        lengths.groupBy("platform")
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
        .select("platform", "sessions", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def approx_top_pages(ev: DataFrame, min_share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Titles holding at least ``min_share`` of page views, in one bounded-memory pass.

    With ``counters`` items tracked, an estimate is off by at most
    ``3.5 / counters`` of the views; the bar lies lower by as much, so no title
    above ``min_share`` is missed.
    """
    title = event_param_string("page_title")
    views = ev.where(is_page_view()).select(title.alias("page_title")).where(F.col("page_title").isNotNull())
    error = 3.5 / counters
    # No more titles than this can reach the bar.
    most = int(1 / (min_share - 2 * error)) + 1
    top = views.agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(page_title, {most}, {counters})").alias("top")
    )
    return (
        top.select("total", F.inline("top"))
        .where(F.col("count") >= F.lit(min_share - error) * F.col("total"))
        .select(
            F.col("item").alias("page_title"),
            F.col("count").cast("double").alias("views_estimate"),
            (F.col("count") / F.col("total")).alias("share"),
        )
    )


def approx_daily_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct devices and user keys per UTC day."""
    return approx_daily_users(events(spark, root))


def approx_session_duration_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate session length quantiles per platform."""
    return approx_session_duration_quantiles(events(spark, root))


def approx_top_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter page titles."""
    return approx_top_pages(events(spark, root))
