"""Session and user jobs against their SQL; the chunked order against the plain one."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickmart.operators import aggregates as agg
from clickmart.plans import sessions
from clickmart.plans.tables import config, events

SQL_DIR = Path(sessions.__file__).parent

JOBS = {
    "session_duration": sessions.session_duration_job,
    "user_total_time": sessions.user_total_time_job,
    "user_first_touch": sessions.user_first_touch_job,
    "session_activity_counts": sessions.session_activity_counts_job,
    "user_distinct_sessions": sessions.user_distinct_sessions_job,
    "representative_attributes": sessions.representative_attributes_job,
    "kpi_counts": sessions.kpi_counts_job,
    "active_user_flag": sessions.active_user_flag_job,
    "engaged_session_flag": sessions.engaged_session_flag_job,
    "first_visit_flag": sessions.first_visit_flag_job,
    "session_start_time": sessions.session_start_time_job,
    "event_order": sessions.event_order_job,
    "page_sequence": sessions.page_sequence_job,
    "session_page_path": sessions.session_page_path_job,
    "landing_second_last_page": sessions.landing_second_last_page_job,
    "login_transition_sessions": sessions.login_transition_sessions_job,
    "inactivity_sessions": sessions.inactivity_sessions_job,
}


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_chunked_orders_equal_plain_windows(spark, odd):
    ev = events(spark, odd)
    excluded = config(spark, odd).excluded_events
    _same(agg.event_order(ev, excluded, hot_key_rows=None), agg.event_order(ev, excluded, hot_key_rows=5, chunk_rows=3))
    _same(agg.page_sequence(ev, hot_key_rows=None), agg.page_sequence(ev, hot_key_rows=4, chunk_rows=2))
    _same(agg.inactivity_sessions(ev, hot_key_rows=None), agg.inactivity_sessions(ev, hot_key_rows=20, chunk_rows=7))


def test_sampled_detection_splits_the_monitoring_device(spark, odd):
    # A threshold above the sample size makes detection work on a sample.
    from clickmart.operators.sequence import CHUNK, DETECTION_SAMPLE_ROWS, assign_chunks

    ev = events(spark, odd).where("user_pseudo_id IS NOT NULL")
    threshold = 2 * DETECTION_SAMPLE_ROWS
    chunked, split = assign_chunks(ev, "user_pseudo_id", "event_timestamp", hot_key_rows=threshold, chunk_rows=100)
    assert split
    assert chunked.where(F.col(CHUNK).isNotNull()).select("user_pseudo_id").distinct().count() >= 1
    _same(
        agg.inactivity_sessions(ev, hot_key_rows=None),
        agg.inactivity_sessions(ev, hot_key_rows=threshold, chunk_rows=100),
    )


def test_a_burst_is_cut_into_even_chunks(spark):
    from clickmart.operators.sequence import CHUNK, sequence_within

    # Made up: one device sends nearly all its rows within 20 ms, and a few over a day.
    n = F.col("id")
    at = F.when(n < 19_900, n).otherwise(n * 4_000_000)
    rows = spark.range(20_000).select(F.lit("bot").alias("key"), at.alias("at"), F.col("id").alias("row"))
    options = {"carry": ["row"], "prev": True, "count": True}
    split = sequence_within(rows, "key", ["at"], hot_key_rows=5_000, chunk_rows=1_000, **options)
    sizes = [r["count"] for r in split.groupBy(CHUNK).count().collect()]
    assert len(sizes) > 10
    assert max(sizes) < 3_000
    _same(split.drop(CHUNK), sequence_within(rows, "key", ["at"], hot_key_rows=None, **options).drop(CHUNK))
