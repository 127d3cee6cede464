"""Cross-checks between the export and the marts stored from it, per shard date.

The stored marts of every shard date are compared with counts taken straight
from the export and with each other.  A build whose marts disagree with their
source, or that left rows of a date the export no longer has, is caught here
before it is published.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.config import MartConfig
from clickmart.functions.attributes import event_param_string, has_key
from clickmart.functions.rules import is_page_view
from clickmart.plans.maintenance import mart_backfill_daily, stored_marts
from clickmart.plans.tables import config, events
from clickmart.sources.events import table_path
from clickmart.sources.sinks import storage_location


def mart_reconciliation(ev: DataFrame, cfg: MartConfig, stored: Mapping[str, DataFrame]) -> DataFrame:
    """Per shard date: export counts next to the totals of the ``stored`` marts, and whether they agree.

    ``stored`` holds the marts as ``maintenance.stored_marts`` reads them, each stamped with its shard date.
    """
    name = F.col("event_name")
    title = event_param_string("page_title")
    source = ev.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("export_rows"),
        F.count_if(is_page_view()).alias("page_views"),
        F.count_if(name.isNotNull() & ~name.isin(sorted(cfg.excluded_events))).alias("kept_events"),
        F.count_if(F.coalesce(title.like(cfg.funnel_page), F.lit(False))).alias("funnel_events"),
        F.count_if(has_key("event_params", "ga_session_id")).alias("counted_rows"),
    )
    date = F.date_format("current_date", "yyyyMMdd").alias("event_date")
    rows = F.count(F.lit(1))
    landing = (
        stored["page"]
        .groupBy("current_date", "session_key")
        .agg(F.count_if(F.col("is_landing_page") == "Y").alias("_landing"))
        .groupBy(date)
        .agg(F.count_if(F.col("_landing") != 1).alias("bad_landing_sessions"))
    )
    parts = [
        stored["session"].groupBy(date).agg(F.sum("session_event_cnt").alias("session_event_sum")),
        stored["user"].groupBy(date).agg(F.sum("user_event_cnt").alias("user_event_sum")),
        stored["page"].groupBy(date).agg(rows.alias("page_mart_rows")),
        landing,
        stored["event"].groupBy(date).agg(rows.alias("event_mart_rows")),
        stored["funnel"].groupBy(date).agg(rows.alias("funnel_rows")),
        stored["funnel_daily"].groupBy(date).agg(rows.alias("funnel_daily_rows")),
    ]
    out = source
    for part in parts:
        out = out.join(part, "event_date", "full")
    out = out.fillna(0)
    consistent = (
        (F.col("session_event_sum") == F.col("export_rows"))
        & (F.col("user_event_sum") == F.col("counted_rows"))
        & (F.col("page_mart_rows") == F.col("page_views"))
        & (F.col("bad_landing_sessions") == 0)
        & (F.col("event_mart_rows") == F.col("kept_events"))
        & (F.col("funnel_rows") == F.col("funnel_events"))
        & (F.col("funnel_daily_rows") == F.col("funnel_rows"))
    )
    return out.select(
        "event_date",
        "export_rows",
        "session_event_sum",
        "counted_rows",
        "user_event_sum",
        "page_views",
        "page_mart_rows",
        "bad_landing_sessions",
        "kept_events",
        "event_mart_rows",
        "funnel_events",
        "funnel_rows",
        "funnel_daily_rows",
        consistent.alias("consistent"),
    )


def mart_reconciliation_job(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Agreement between ``root``'s export and the marts stored in the folder ``marts``.

    Without a folder, the marts of all shards are built and stored first.
    """
    ev, cfg = events(spark, root), config(spark, root)
    if marts is None:
        marts = storage_location(spark, "reconciled_marts", root)
        first, last = ev.agg(F.min("event_date"), F.max("event_date")).first()
        if first is None:
            raise ValueError("the export holds no rows")
        mart_backfill_daily(spark, table_path(root, "web_events"), first, last, cfg, marts)
    return mart_reconciliation(ev, cfg, stored_marts(spark, marts, cfg))
