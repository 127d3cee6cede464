"""Stored results replace what they stand for, and the feed may be a file or a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickmart.plans import marts
from clickmart.plans.tables import config


def counts(df, *keys):
    return {tuple(r[k] for k in keys): r["rows"] for r in df.collect()}


def test_daily_funnel_of_an_empty_day_is_empty(spark, sf001, tmp_path):
    as_of = dt.date(2026, 12, 1)
    marts.funnel_mart_job(spark, sf001, as_of, str(tmp_path))
    assert marts.funnel_mart_daily_job(spark, sf001, "20990101", as_of, str(tmp_path)).count() == 0


def test_partitioned_writes_do_not_sort_rows(spark, tmp_path):
    from clickmart.sources import sinks

    held = []
    # One task meets more dates than it may hold files open for.
    rows = spark.range(0, 3000, 1, 1).select("id", (F.col("id") % 100).alias("day"))
    for write in (sinks.write_partitioned, sinks.replace_partitioned):
        before = spark.conf.get(sinks.OPEN_FILES)
        out = str(tmp_path / write.__name__)
        write(rows, out, "day")
        assert spark.conf.get(sinks.OPEN_FILES) == before
        assert spark.read.parquet(out).groupBy("day").count().where("count = 30").count() == 100
        stored = spark.read.parquet(f"{out}/day=1").collect()
        held.append(sorted(r.id for r in stored))
    assert held[0] == held[1] == list(range(1, 3000, 100))
    with sinks._unsorted(spark):
        assert int(spark.conf.get(sinks.OPEN_FILES)) > 0
