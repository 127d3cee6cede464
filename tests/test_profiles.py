"""Merging shards into stored device profiles."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from clickmart.plans import profiles
from clickmart.plans.tables import events
from tests.oracle import assert_matches_sql

SQL = (Path(profiles.__file__).parent / "user_profile_upsert.sql").read_text()


def files(out: str) -> dict[str, set[str]]:
    folders = Path(out).glob("by_8/profiles/bucket=*")
    return {folder.name: {f.name for f in folder.glob("*.parquet")} for folder in folders}


def test_one_by_one_in_any_order_and_twice(spark, odd, tmp_path):
    ev, out = events(spark, odd), str(tmp_path)
    shards = sorted(row[0] or "" for row in ev.select("event_date").distinct().collect())
    late, rest = shards[1], [shards[0], *shards[2:]]
    profiles.merge_shards(ev, rest[:-1], out, 8)
    profiles.merge_shards(ev, rest[-1:], out, 8)
    profiles.merge_shards(ev, [late], out, 8)
    profiles.merge_shards(ev, shards, out, 8)
    assert_matches_sql(profiles.stored_profiles(spark, out, 8), odd, SQL)


def test_only_buckets_with_devices_of_the_shard_are_written(spark, odd, tmp_path):
    ev, out = events(spark, odd), str(tmp_path)
    profiles.merge_shards(ev.withColumn("event_date", F.lit("20260101")), ["20260101"], out, 8)
    before = files(out)
    one = ev.where("user_pseudo_id IS NOT NULL").limit(1).withColumn("event_date", F.lit("20260102"))
    profiles.merge_shards(one, ["20260102"], out, 8)
    after = files(out)
    assert len(before) > 1 and sum(before[b] != after[b] for b in after) == 1


def test_a_merge_that_stopped_half_way_is_repeated(spark, odd, tmp_path):
    ev, out = events(spark, odd), str(tmp_path)
    shards = sorted(row[0] or "" for row in ev.select("event_date").distinct().collect())
    # As if the run had ended with some devices' buckets written, before the shards were listed as merged.
    half = profiles.shard_profiles(ev, 8).where("bucket < 4").select("user_pseudo_id").distinct()
    profiles.merge_shards(ev.join(half, "user_pseudo_id", "left_semi"), shards, out, 8)
    spark.createDataFrame([], "shard string").write.mode("overwrite").parquet(f"{out}/by_8/shards")
    profiles.merge_shards(ev, shards, out, 8)
    assert_matches_sql(profiles.stored_profiles(spark, out, 8), odd, SQL)
