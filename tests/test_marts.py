"""The marts against independently written join-form SQL, and their laws."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickmart.plans import marts
from clickmart.sources import load_mart_config, read_events, table_path
from tests.oracle import assert_matches_sql

SQL_DIR = Path(marts.__file__).parent
TODAY = dt.datetime.now(dt.timezone.utc).date()


@pytest.mark.parametrize("name", ["funnel", "event", "page", "session", "user"])
def test_mart_matches_sql(spark, root, name):
    cfg = load_mart_config(spark, root, TODAY)
    ev = read_events(spark, table_path(root, "web_events"))
    df = marts.MARTS[name](ev, cfg)
    assert_matches_sql(df, root, (SQL_DIR / f"{name}_mart.sql").read_text())


@pytest.mark.parametrize("name", ["event", "page"])
def test_split_hot_keys_change_nothing(spark, odd, name):
    # Tiny thresholds force the chunked path for every busy session.
    cfg = load_mart_config(spark, odd, TODAY)
    ev = read_events(spark, table_path(odd, "web_events"))
    plain = marts.MARTS[name](ev, cfg, hot_key_rows=None)
    split = marts.MARTS[name](ev, cfg, hot_key_rows=3, chunk_rows=2)
    assert split.exceptAll(plain).count() == 0
    assert plain.exceptAll(split).count() == 0


def test_session_counts_sum_to_rows(spark, root):
    cfg = load_mart_config(spark, root, TODAY)
    ev = read_events(spark, table_path(root, "web_events"))
    total = marts.session_mart(ev, cfg).agg(F.sum("session_event_cnt")).first()[0]
    assert total == ev.count()


def test_page_mart_landing_and_exit(spark, root):
    cfg = load_mart_config(spark, root, TODAY)
    ev = read_events(spark, table_path(root, "web_events"))
    pages = marts.page_mart(ev, cfg)
    per = pages.groupBy("session_key").agg(
        F.count_if(F.col("is_landing_page") == "Y").alias("landing"),
        F.count_if(F.col("is_last_page") == "Y").alias("last"),
        F.count("*").alias("n"),
    )
    assert per.where("landing != 1").count() == 0
    assert per.where("(n > 1 AND last != 1) OR (n = 1 AND last != 0)").count() == 0


@pytest.mark.parametrize("name", ["user", "session", "page", "event", "funnel"])
def test_repartitioning_the_input_changes_nothing(spark, odd, name):
    cfg = load_mart_config(spark, odd, TODAY)
    ev = read_events(spark, table_path(odd, "web_events"))
    once = marts.MARTS[name](ev, cfg)
    shuffled = marts.MARTS[name](ev.repartition(5, "event_name"), cfg)
    assert once.exceptAll(shuffled).count() == 0
    assert shuffled.exceptAll(once).count() == 0


def test_daily_funnels_add_up_to_the_whole_funnel(spark, odd):
    from functools import reduce

    from clickmart.sources.events import read_daily_shard

    cfg = load_mart_config(spark, odd, TODAY)
    path = table_path(odd, "web_events")
    whole = marts.funnel_mart(read_events(spark, path), cfg)
    days = sorted(r[0] for r in read_events(spark, path).select("event_date").distinct().collect())
    daily = reduce(
        lambda a, b: a.unionByName(b),
        [marts.funnel_mart_daily(read_daily_shard(spark, path, d), cfg) for d in days],
    )
    assert whole.exceptAll(daily).count() == 0
    assert daily.exceptAll(whole).count() == 0


def test_page_mart_cleans_a_url_once_for_all_levels(spark, sf001):
    ev = read_events(spark, table_path(sf001, "web_events"))
    plan = marts.page_mart(ev, load_mart_config(spark, sf001, TODAY))._jdf.queryExecution().optimizedPlan().toString()
    # The cleaned path stands in a condition and in its result.
    assert plan.count("^https?://") == 2
