"""A table of device profiles that shards are merged into.

Devices are dealt into buckets by a hash of their id, and the table is stored by bucket.  Merging a
shard reads and writes the buckets of the devices in it; the files of all others stay as they are.

Each bucket also lists the shards merged into it, in one row without a device.  It is written together
with the profiles, so a merge that stopped after some buckets adds nothing twice when it is
repeated.  Shards that are in all of their buckets are listed once more for the whole table and not
read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.plans.tables import events
from clickmart.sources.sinks import storage_location, write_partitioned

BUCKETS = 64
PROFILES = (
    "user_pseudo_id string, first_seen_timestamp bigint, last_seen_timestamp bigint, event_cnt bigint, shard_cnt bigint, "
    "last_login struct<event_timestamp:bigint,user_id:string>, shards array<string>, bucket int"
)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _table(out: str, buckets: int) -> str:
    # Another number of buckets deals the devices anew, so it is another table.
    return f"{out}/by_{buckets}"


def shard_profiles(ev: DataFrame, buckets: int) -> DataFrame:
    """What every shard of ``ev`` says about each of its devices; rows without a device are left out."""
    login = F.when(F.col("user_id") != "", F.struct("event_timestamp", "user_id"))
    return (
        ev.where("user_pseudo_id IS NOT NULL")
        .groupBy(F.coalesce("event_date", F.lit("")).alias("shard"), "user_pseudo_id")
        .agg(
            F.min("event_timestamp").alias("first_seen_timestamp"),
            F.max("event_timestamp").alias("last_seen_timestamp"),
            F.count(F.lit(1)).alias("event_cnt"),
            F.count_distinct("event_date").alias("shard_cnt"),
            F.max(login).alias("last_login"),
        )
        .withColumn("bucket", F.pmod(F.xxhash64("user_pseudo_id"), F.lit(buckets)).cast("int"))
    )


def merge_shards(ev: DataFrame, shards: Sequence[str], out: str, buckets: int = BUCKETS) -> None:
    """Merge ``shards``, whose rows ``ev`` holds, into the profiles stored at ``out``.

    Shards may come in any order, one by one or together.  Those merged before change nothing.
    """
    spark, path = ev.sparkSession, _table(out, buckets)
    merged = {row.shard for row in _read(spark, f"{path}/shards", "shard string").distinct().collect()}
    shards = sorted(set(shards) - merged)
    if not shards:
        return
    fresh = shard_profiles(ev.where(F.coalesce("event_date", F.lit("")).isin(shards)), buckets).checkpoint()
    touched = [row.bucket for row in fresh.select("bucket").distinct().collect()]
    old = _read(spark, f"{path}/profiles", PROFILES).where(F.col("bucket").isin(touched))
    lists = old.where("user_pseudo_id IS NULL").select("bucket", "shards")
    new = fresh.join(lists, "bucket", "left").where(~F.coalesce(F.array_contains("shards", F.col("shard")), F.lit(False)))
    listed = new.select("bucket", F.array("shard").alias("shards")).distinct()
    parts = old.unionByName(new.drop("shard", "shards"), True).unionByName(listed, True)
    # A device has one row per bucket and shard at most, so buckets are of even size.
    profiles = (
        parts.repartition("bucket")
        .groupBy("bucket", "user_pseudo_id")
        .agg(
            F.min("first_seen_timestamp").alias("first_seen_timestamp"),
            F.max("last_seen_timestamp").alias("last_seen_timestamp"),
            F.sum("event_cnt").alias("event_cnt"),
            F.sum("shard_cnt").alias("shard_cnt"),
            F.max("last_login").alias("last_login"),
            F.array_distinct(F.flatten(F.collect_list("shards"))).alias("shards"),
        )
    )
    write_partitioned(profiles.select(*old.columns), f"{path}/profiles", "bucket")
    spark.range(1).select(F.explode(F.array(*map(F.lit, shards))).alias("shard")).write.mode("append").parquet(f"{path}/shards")


def stored_profiles(spark: SparkSession, out: str, buckets: int = BUCKETS) -> DataFrame:
    """One row per device: first and last event, rows, shards and latest login id."""
    return (
        _read(spark, f"{_table(out, buckets)}/profiles", PROFILES)
        .where("user_pseudo_id IS NOT NULL")
        .select(
            "user_pseudo_id",
            "first_seen_timestamp",
            "last_seen_timestamp",
            "event_cnt",
            "shard_cnt",
            F.col("last_login.user_id").alias("last_user_id"),
        )
    )


def user_profile_upsert_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the shards of ``root`` that its stored device profiles lack and read them back."""
    out = out or storage_location(spark, "device_profiles", root)
    ev = events(spark, root)
    # One value per date.
    merge_shards(ev, [row[0] or "" for row in ev.select("event_date").distinct().collect()], out)
    return stored_profiles(spark, out)
