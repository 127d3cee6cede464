"""Parsing jobs over the distinct URLs, titles and event names of the export.

Each reads one looked-up column, drops NULLs and deduplicates it (a partial
then final aggregate, so a value repeated in every row shuffles once per
task), then applies the ``functions.text`` parsers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions import text
from clickmart.functions.attributes import event_param_string
from clickmart.plans.tables import config, events


def distinct_values(ev: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct non-NULL string values of event parameter ``key``."""
    return ev.select(event_param_string(key).alias(name)).where(F.col(name).isNotNull()).distinct()


def strip_url_query_job(spark: SparkSession, root: str) -> DataFrame:
    """Every page URL cut before its query string or fragment."""
    urls = distinct_values(events(spark, root), "page_location", "page_location")
    return urls.select("page_location", text.strip_url_query(F.col("page_location")).alias("page_path"))


def _clean(url: Column) -> Column:
    return text.clean_url_path(text.strip_url_query(url))


def clean_url_path_job(spark: SparkSession, root: str) -> DataFrame:
    """Every page URL reduced to its path."""
    urls = distinct_values(events(spark, root), "page_location", "page_location")
    return urls.select("page_location", _clean(F.col("page_location")).alias("clean_path"))


def url_segments_job(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty path segments of every page URL."""
    urls = distinct_values(events(spark, root), "page_location", "page_location")
    segs = text.url_segments(_clean(F.col("page_location")))
    return urls.select("page_location", segs.alias("segments")).select(
        "page_location", "segments", F.size("segments").cast("long").alias("segment_cnt")
    )


def url_hierarchy_job(spark: SparkSession, root: str) -> DataFrame:
    """Four-level URL path hierarchy of every page URL."""
    urls = distinct_values(events(spark, root), "page_location", "page_location")
    levels = text.url_levels(_clean(F.col("page_location")))
    return urls.select("page_location", *[c.alias(f"page_loc_{k}depth") for k, c in enumerate(levels, 1)])


def title_hierarchy_job(spark: SparkSession, root: str) -> DataFrame:
    """Four-level trimmed title hierarchy of every page title."""
    titles = distinct_values(events(spark, root), "page_title", "page_title")
    levels = text.title_levels(F.col("page_title"))
    return titles.select("page_title", *[c.alias(f"page_title_{k}depth") for k, c in enumerate(levels, 1)])


def event_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Top-level category and row count of every event name."""
    return (
        events(spark, root)
        .where(F.col("event_name").isNotNull())
        .groupBy("event_name")
        .agg(F.count(F.lit(1)).alias("events"))
        .select("event_name", text.event_category(F.col("event_name")).alias("event_name_1depth"), "events")
    )


def funnel_step_parse_job(spark: SparkSession, root: str) -> DataFrame:
    """Product, step, detail and step name of every application-page title."""
    cfg = config(spark, root)
    titles = distinct_values(events(spark, root), "page_title", "page_title").where(
        F.col("page_title").like(cfg.funnel_page)
    )
    t = F.col("page_title")
    return titles.select(
        "page_title",
        text.funnel_insurance_name(t).alias("insurance_name"),
        text.funnel_step(t).alias("funnel_step"),
        text.funnel_step_detail(t).alias("funnel_step_detail"),
        text.funnel_step_name(t).alias("funnel_step_name"),
    )
