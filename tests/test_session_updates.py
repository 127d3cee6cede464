"""The session mart that grows shard by shard equals the one built at once."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickmart.plans import marts, session_updates
from clickmart.plans.tables import config, events
from clickmart.sources.sinks import write_dated_mart
from tests.oracle import assert_matches_sql, normalize

AS_OF = dt.date(2026, 12, 3)


def test_job_matches_sql_of_the_session_mart(spark, root):
    sql = (Path(marts.__file__).parent / "session_mart.sql").read_text()
    assert_matches_sql(session_updates.session_mart_incremental_job(spark, root), root, sql)


def test_updates_touch_only_their_days_and_count_once(spark, odd, tmp_path):
    ev, cfg, out = events(spark, odd), config(spark, odd, AS_OF), str(tmp_path)
    shards = sorted(r[0] for r in ev.select("event_date").distinct().collect())
    session_updates.add_shards(ev, shards[:-3], cfg, out)
    files = lambda: {d: set(os.listdir(f"{out}/sessions/{d}")) for d in os.listdir(f"{out}/sessions") if "=" in d}
    before = files()
    # Later shards may come first, and late rows change sessions that ended days ago.
    session_updates.add_shards(ev, [shards[-1]], cfg, out)
    kept = {day for day, names in files().items() if before.get(day) == names}
    assert len(kept) > 5 and len(kept) < len(before)
    session_updates.add_shards(ev, [shards[-1]], cfg, out)
    # A run that stopped after its sessions were stored, but before its shards were listed, is repeated.
    again = spark.read.parquet(f"{out}/shards").where(F.col("shard") != shards[-1]).collect()
    spark.createDataFrame(again).write.parquet(f"{out}/listed")
    os.rename(f"{out}/shards", f"{out}/complete")
    os.rename(f"{out}/listed", f"{out}/shards")
    found = session_updates.session_mart_incremental(spark, ev, cfg, AS_OF, out).collect()
    columns = [c for c in marts.session_mart(ev, cfg, AS_OF).columns]
    assert normalize(found) == normalize(marts.session_mart(ev, cfg, AS_OF).select(columns).collect())


def test_no_events(spark, odd, tmp_path):
    ev = events(spark, odd).limit(0)
    assert session_updates.session_mart_incremental(spark, ev, config(spark, odd), AS_OF, str(tmp_path)).count() == 0


def test_failed_build_keeps_the_stored_date(spark, tmp_path):
    out, day, next_day = str(tmp_path / "mart"), AS_OF, AS_OF + dt.timedelta(days=1)
    rows = lambda n, *days: spark.range(n).withColumn("current_date", F.explode(F.array(*map(F.lit, days))))
    write_dated_mart(rows(10, day, next_day), out, day, next_day)
    failing = rows(10, day).withColumn("id", F.when(F.col("id") > 8, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made to fail"):
        write_dated_mart(failing, out, day, next_day)
    counts = lambda: {r[0]: r[1] for r in spark.read.parquet(out).groupBy("current_date").count().collect()}
    assert counts() == {day: 10, next_day: 10}
    # A date of the range without new rows is emptied, others stay.
    write_dated_mart(rows(3, day), out, day, next_day)
    assert counts() == {day: 3}
    write_dated_mart(rows(0, next_day), out, next_day)
    assert counts() == {day: 3}


def test_several_updates_sum_up_their_shards_in_one_go(spark, odd, tmp_path, monkeypatch):
    ev, cfg = events(spark, odd), config(spark, odd, AS_OF)
    scans, summed = [], session_updates.shard_sessions
    monkeypatch.setattr(session_updates, "shard_sessions", lambda *a: scans.append(1) or summed(*a))
    found = session_updates.session_mart_incremental(spark, ev, cfg, AS_OF, str(tmp_path))
    assert found.count() == marts.session_mart(ev, cfg, AS_OF).count()
    assert len(scans) == 1
