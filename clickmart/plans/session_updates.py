"""Keep the session mart current by adding one shard at a time.

What the mart needs to know of a session adds up: counts, smallest values, its
first two pages and its last.  These figures are stored per session, partitioned by the day in
which the session began, which its key tells.  A shard is summed up on its own and
merged into the days that it has sessions of, the last few as a rule; other days
are neither read nor written, and no earlier shard is.

Every stored day lists the shards in it, so a run that stopped half-way adds nothing twice
when it is repeated.  Shards that are in all of their days are listed once more for
the whole table; those are not even read again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.config import MartConfig
from clickmart.functions.time import session_start_date
from clickmart.plans import marts
from clickmart.plans.tables import config, events
from clickmart.sources.sinks import read_dated_mart, storage_location, write_dated_mart, write_partitioned

DAY = "start_day"
PAGES = "array<struct<t:bigint,u:string>>"
#: How the figures of a session's parts combine; all others are the smallest of their values.
LARGEST = ("_engaged", "_t1", "last_page")


def start_day(key: Column) -> Column:
    """The day in which a session began, from the epoch seconds at the end of its key."""
    date = session_start_date(F.substring(key, -10, 10).try_cast("long"))
    return F.coalesce(F.date_format(date, "yyyyMMdd"), F.lit("none"))


def shard_sessions(ev: DataFrame, cfg: MartConfig) -> DataFrame:
    """The figures of every session in every shard of ``ev``."""
    shard = F.coalesce("event_date", F.lit("")).alias("shard")
    rows = marts.session_rows(ev.withColumn("shard", shard), ["shard"])
    grain = ["shard", *marts.SESSION_GRAIN]
    measured = rows.groupBy(*grain).agg(*marts.session_measures(cfg), F.max(marts.page_seen()).alias("last_page"))
    # Spark cuts each session to two pages before it shuffles them.
    place = F.row_number().over(Window.partitionBy(*grain).orderBy("page"))
    pages = rows.select(*grain, marts.page_seen().alias("page")).where("page IS NOT NULL").withColumn("place", place)
    first = pages.where("place <= 2").groupBy(*grain).agg(F.sort_array(F.collect_list("page")).alias("first_pages"))
    joined = marts.null_safe_left_join(measured, first, grain)
    return joined.withColumns(
        {"first_pages": F.coalesce("first_pages", F.array().cast(PAGES)), DAY: start_day(F.col("session_key"))}
    )


def _merged(parts: DataFrame, cfg: MartConfig) -> DataFrame:
    """One row per session out of its parts, with the bounds of its session key."""
    counts = ("session_event_cnt", "session_pageview_cnt", *(f"session_{r.metric_suffix}" for r in cfg.counted_rules))
    grain = [DAY, *marts.SESSION_GRAIN]

    def combined(name: str) -> Column:
        if name == "first_pages":
            return F.slice(F.sort_array(F.flatten(F.collect_list(name))), 1, 2)
        return F.sum(name) if name in counts else F.max(name) if name in LARGEST else F.min(name)

    figures = [combined(c).alias(c) for c in parts.columns if c not in grain]
    return marts.session_bounds(parts.groupBy(*grain).agg(*figures), [DAY])


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, empty before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def added_shards(spark: SparkSession, out: str) -> set[str]:
    """The shards that ``out`` holds completely: one value per date."""
    return {row.shard for row in _read(spark, f"{out}/shards", "shard string").distinct().collect()}


def add_shards(ev: DataFrame, shards: Sequence[str], cfg: MartConfig, out: str) -> None:
    """Merge ``shards``, whose rows ``ev`` holds, into the sessions stored at ``out``.

    Shards may come in any order.  Those added before change nothing.  ``cfg`` must count
    the same conversions each time.
    """
    add_in_turn(ev, [shards], cfg, out)


def add_in_turn(ev: DataFrame, updates: Sequence[Sequence[str]], cfg: MartConfig, out: str) -> None:
    """``add_shards`` for each list of shards in ``updates``, one after the other."""
    added = added_shards(ev.sparkSession, out)
    updates = [new for shards in updates if (new := sorted(set(shards) - added))]
    if not updates:
        return
    # Every shard is summed up on its own, but all in one scan: an export need not be sorted by shard.
    wanted = F.coalesce("event_date", F.lit("")).isin([s for shards in updates for s in shards])
    fresh = shard_sessions(ev.where(wanted), cfg).checkpoint()
    for shards in updates:
        _merge_shards(fresh.where(F.col("shard").isin(shards)), shards, cfg, out)


def _merge_shards(fresh: DataFrame, shards: Sequence[str], cfg: MartConfig, out: str) -> None:
    """Merge the sessions ``fresh`` of ``shards`` into those stored at ``out``."""
    spark = fresh.sparkSession
    kept = _merged(fresh.drop("shard"), cfg)
    stored = _read(spark, f"{out}/sessions", kept.withColumn("shards", F.array().cast("array<string>")).schema)
    # A handful of dates: those of the shards' sessions.
    days = [row[0] for row in fresh.select(DAY).distinct().collect()]
    old = stored.where(F.col(DAY).isin(days))
    known = old.groupBy(DAY).agg(F.first("shards").alias("shards"))
    new = fresh.join(known, DAY, "left").where(~F.coalesce(F.array_contains("shards", F.col("shard")), F.lit(False)))
    parts = old.select(*fresh.drop("shard").columns).unionByName(new.drop("shard", "shards"))
    listed = F.array_union(F.coalesce("shards", F.array().cast("array<string>")), F.array(*map(F.lit, shards)))
    merged = _merged(parts, cfg).join(known, DAY, "left").withColumn("shards", listed)
    write_partitioned(merged.select(*stored.columns), f"{out}/sessions", DAY)
    spark.range(1).select(F.explode(F.array(*map(F.lit, shards))).alias("shard")).write.mode("append").parquet(f"{out}/shards")


def stored_session_mart(spark: SparkSession, cfg: MartConfig, as_of: dt.date, out: str) -> DataFrame:
    """The session mart out of the sessions stored at ``out``, without another shuffle."""
    page = lambda k: F.get("first_pages", k)["u"]
    sessions = spark.read.parquet(f"{out}/sessions").withColumns(
        {
            "landing_page_path": page(F.lit(0)),
            "second_page_path": page(F.lit(1)),
            "last_page_path": F.col("last_page.u"),
        }
    )
    return marts.finished_sessions(sessions, cfg, as_of)


def session_mart_incremental(
    spark: SparkSession, ev: DataFrame, cfg: MartConfig, as_of: dt.date, out: str, first_day: str | None = None
) -> DataFrame:
    """Bring the session mart at ``out`` up to the newest shard of ``ev`` and store it under ``as_of``.

    Shards before ``first_day`` (the seventh latest, unless given) start the mart in one go if they are
    new to it; each later one is an update of its own.  The result equals a session mart built from all shards.
    """
    # One value per date.
    shards = sorted(row[0] or "" for row in ev.select("event_date").distinct().collect())
    first_day = first_day or (shards[-7:] or [""])[0]
    add_in_turn(ev, [[s for s in shards if s < first_day], *([s] for s in shards if s >= first_day)], cfg, out)
    if not shards:
        return marts.session_mart(ev, cfg, as_of)
    mart = stored_session_mart(spark, cfg, as_of, out)
    write_dated_mart(mart, f"{out}/mart", as_of)
    return read_dated_mart(spark, f"{out}/mart", mart.schema).where(F.col("current_date") == F.lit(as_of))


def session_mart_incremental_job(
    spark: SparkSession, root: str, as_of: dt.date | None = None, first_day: str | None = None, out: str | None = None
) -> DataFrame:
    """Update ``root``'s stored session mart with the shards that it lacks and read it back."""
    as_of = as_of or marts.utc_today()
    out = out or storage_location(spark, "session_updates", root)
    return session_mart_incremental(spark, events(spark, root), config(spark, root, as_of), as_of, out, first_day)
