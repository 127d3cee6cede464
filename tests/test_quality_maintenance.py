"""Quality reports and storing jobs against their SQL, plus rerun laws."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickmart.plans import profiles, quality
from clickmart.plans.tables import config, events
from tests.oracle import assert_matches_sql

SQL_DIR = Path(quality.__file__).parent

JOBS = {
    "export_quality_report": quality.export_quality_report_job,
    "duplicate_event_rows": quality.duplicate_event_rows_job,
    "late_shard_rows": quality.late_shard_rows_job,
    "repeated_param_keys": quality.repeated_param_keys_job,
    "attribute_coverage_report": quality.attribute_coverage_report_job,
    "user_profile_upsert": profiles.user_profile_upsert_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, root, name):
    df = JOBS[name](spark, root)
    assert_matches_sql(df, root, (SQL_DIR / f"{name}.sql").read_text())


def test_marts_reconcile_with_the_export(spark, root):
    from clickmart.plans import reconciliation

    df = reconciliation.mart_reconciliation_job(spark, root)
    assert_matches_sql(df, root, (SQL_DIR / "mart_reconciliation.sql").read_text())


def test_repeats_are_counted_without_moving_whole_rows(spark, sf001):
    from clickmart.operators.quality import duplicate_event_rows

    ev = events(spark, sf001).limit(20)
    # Made-up near copies: a NULL device struct, one with a NULL field, and a bag in another order.
    empty = F.struct(F.lit(None).cast("string").alias("operating_system"))
    near = [ev, ev.withColumn("device", F.lit(None).cast(ev.schema["device"].dataType)), ev.withColumn("device", empty)]
    near.append(ev.withColumn("event_params", F.reverse("event_params")))
    rows = near[0].unionByName(near[1]).unionByName(near[2]).unionByName(near[3])
    whole = rows.groupBy(*rows.columns).count().where("count > 1")
    found = duplicate_event_rows(rows)
    assert sorted(r["copies"] for r in found.collect()) == sorted(r["count"] for r in whole.collect())
    shuffled = found._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [")[1].split("]")[0]
    assert "event_params" not in shuffled
