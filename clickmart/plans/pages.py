"""How long visitors stay on pages, and traffic at every level of the site's trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.attributes import event_param_string
from clickmart.functions.keys import session_key
from clickmart.functions.rules import is_page_view
from clickmart.functions.text import clean_url_path, strip_url_query, title_levels, title_parts, unicode_trim, url_levels
from clickmart.functions.time import MICROS
from clickmart.operators.joins import null_safe_left_join
from clickmart.operators.sequence import DEFAULT_CHUNK_ROWS, DEFAULT_HOT_KEY_ROWS, assign_chunks, running, sequence_within
from clickmart.plans.tables import events

#: Shares of visitors still on the page at the times reported.
STAYING = {"q25_seconds": 0.75, "median_seconds": 0.5, "q75_seconds": 0.25}
ROUNDING = 1e-9


def page_times(ev: DataFrame, hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``page``, ``time`` in microseconds and ``complete`` of every page view in a session.

    A view lasts until the next one.  The last one's true end is unknown: it lasts at least until the
    session's last event, and is not complete.
    """
    page = F.array_join(F.transform(title_parts(event_param_string("page_title")), unicode_trim), ">")
    rows = ev.select(session_key().alias("session_key"), "event_timestamp", "event_name", page.alias("page"))
    rows = rows.where("session_key IS NOT NULL")
    views = rows.where(is_page_view()).select("session_key", "event_timestamp", "page").distinct()
    ends = rows.groupBy("session_key").agg(F.max("event_timestamp").alias("end"))
    order = ["event_timestamp", "page"]
    steps = sequence_within(views, "session_key", order, ["event_timestamp"], hot_key_rows=hot_key_rows, chunk_rows=chunk_rows)
    lasted = lambda until: (F.col(until) - F.col("event_timestamp")).alias("time")
    whole = steps.where("seq_has_next").select("page", lasted("next_event_timestamp"), F.lit(True).alias("complete"))
    last = steps.where("NOT seq_has_next").join(ends, "session_key")
    return whole.unionByName(last.select("page", lasted("end"), F.lit(False).alias("complete")))


def time_survival(
    times: DataFrame, hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Quartiles of the time on each page by the Kaplan-Meier estimate, from the rows of ``page_times``.

    Every time at which views end lowers the share of visitors still there by the part that leaves of
    those who were seen to stay that long.  A quartile that the share never reaches is NULL.
    """
    per_time = (
        times.groupBy("page", "time")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("complete").alias("ended"))
        .checkpoint()
    )
    totals = per_time.groupBy("page").agg(F.sum("n").alias("views"), F.sum("ended").alias("complete_views"))
    chunked, _ = assign_chunks(per_time, "page", "time", hot_key_rows, chunk_rows)
    seen = null_safe_left_join(running(chunked, "page", ["time"], F.col("n"), "gone", before=True), totals, ["page"])
    stay = 1 - F.col("ended") / (F.col("views") - F.col("gone"))
    # The share is a product, kept as a sum of logarithms.
    left = running(seen, "page", ["time"], F.when(stay > 0, F.log(stay)).otherwise(F.lit(float("-inf"))), "left")
    reached = lambda share: F.min(F.when((F.col("ended") > 0) & (F.exp("left") <= share + ROUNDING), F.col("time")))
    return left.groupBy("page").agg(
        F.sum("n").alias("views"),
        F.sum("ended").alias("complete_views"),
        *[(reached(share) / F.lit(MICROS)).alias(name) for name, share in STAYING.items()],
    )


def content_tree_report(ev: DataFrame) -> DataFrame:
    """Page views, sessions and devices of every section in the title tree and the URL tree.

    Level 0 is the whole site.  A session or device counts once per section, however many of its
    pages it views.
    """
    title, url = F.col("title"), clean_url_path(strip_url_query(F.col("url")))
    node = lambda tree, level, name: F.struct(
        F.lit(tree).alias("tree"), F.lit(level).cast("long").alias("level"), name.alias("node")
    )
    sections = [
        node(tree, level, name)
        for tree, levels in (("title", title_levels(title)), ("url", [F.when(F.col("url").isNotNull(), c) for c in url_levels(url)]))
        for level, name in enumerate([F.lit(""), *levels])
    ]
    # Repeated views of a page in a session are one row before they are dealt to the sections.
    views = (
        ev.where(is_page_view())
        .groupBy(
            event_param_string("page_title").alias("title"),
            event_param_string("page_location").alias("url"),
            session_key().alias("session_key"),
            "user_pseudo_id",
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        views.select("session_key", "user_pseudo_id", "n", F.inline(F.array(*sections)))
        .where("node IS NOT NULL")
        .groupBy("tree", "level", "node")
        .agg(
            F.sum("n").alias("page_views"),
            F.count_distinct("session_key").alias("sessions"),
            F.count_distinct("user_pseudo_id").alias("devices"),
        )
    )


# ---------------------------------------------------------------- jobs over a folder of tables


def page_time_survival_job(spark: SparkSession, root: str) -> DataFrame:
    """Time on each page of ``root``'s export."""
    return time_survival(page_times(events(spark, root)))


def content_tree_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Traffic in every section of the site in ``root``'s export."""
    return content_tree_report(events(spark, root))
