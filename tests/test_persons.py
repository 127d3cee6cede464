"""Persons, policy designs and the pseudonymised export."""

from __future__ import annotations

import hashlib
import hmac
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickmart.functions.attributes import event_param_string, user_property
from clickmart.plans import designs, marts, persons, sharing
from clickmart.plans.tables import config, events
from tests.oracle import assert_matches_sql

SQL_DIR = Path(persons.__file__).parent


@pytest.mark.parametrize(
    "job", [persons.person_mart_job, persons.abandoned_applications_job, designs.policy_design_conversion_job]
)
def test_matches_sql(spark, root, job):
    name = job.__name__.removesuffix("_job")
    assert_matches_sql(job(spark, root), root, (SQL_DIR / f"{name}.sql").read_text())


def test_pseudonyms_are_keyed_hashes(spark):
    for key in (b"a made-up key", b"long" * 40):
        got = spark.createDataFrame([("é 1",)], "id string").select(sharing.keyed_hash(F.col("id"), key)).first()[0]
        assert got == hmac.new(key, "é 1".encode(), hashlib.sha256).hexdigest()


def test_export_copy_keeps_all_but_ids_and_queries(spark, root, tmp_path):
    ev = events(spark, root)
    copy = sharing.pseudonymised_export_job(spark, root, b"a made-up key", str(tmp_path))
    assert copy.schema.simpleString() == ev.schema.simpleString()
    same = ["event_date", "event_timestamp", "event_name", "platform", "device", "traffic_source"]
    assert copy.select(*same).exceptAll(ev.select(*same)).isEmpty() and copy.count() == ev.count()
    for c in (F.col("user_pseudo_id"), F.col("user_id"), user_property("up_mid")):
        old, new = ({r[0] for r in df.select(c).distinct().collect()} for df in (ev, copy))
        assert len(old) == len(new) and old & new <= {None, ""}
    urls = copy.select(event_param_string("page_location").alias("url"))
    assert urls.where("url RLIKE '[?#]' OR url = ''").isEmpty() and not urls.where("url IS NOT NULL").isEmpty()
    cfg = config(spark, root)
    assert marts.session_mart(copy, cfg).count() == marts.session_mart(ev, cfg).count()
