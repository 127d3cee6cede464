"""Data-quality operators over the raw export.

Rows are repeats when equal in all twelve columns, nested bags included
(compared element by element in stored order, NULL equal to NULL).  Reports on
repeats group on a SHA-256 digest of the twelve columns, so that they shuffle
32 bytes and the columns they show rather than the row itself.  Bag checks use higher-order
functions inside each row; only rows that actually have a finding are
exploded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.attributes import has_key
from clickmart.functions.time import korea_day_text
from clickmart.schema import EVENT_COLUMNS

BAGS = ("event_params", "user_properties")


def row_digest() -> Column:
    """32 bytes that are equal for rows equal in all twelve columns."""
    return F.unhex(F.sha2(F.to_json(F.struct(*EVENT_COLUMNS)), 256))


def row_copies(ev: DataFrame, shown: Sequence[str]) -> DataFrame:
    """The ``shown`` columns of each distinct row with ``copies``: how many times it occurs."""
    rows = ev.select(*shown, row_digest().alias("_digest"))
    return rows.groupBy(*shown, "_digest").agg(F.count(F.lit(1)).alias("copies")).drop("_digest")


def has_repeated_key(bag: str) -> Column:
    keys = F.col(bag).getField("key")
    return F.coalesce(F.size(F.array_distinct(keys)) < F.size(keys), F.lit(False))


def is_late(event_date: Column | None = None) -> Column:
    """The row sits in a shard other than its Korea-time event date."""
    shard = F.col("event_date") if event_date is None else event_date
    return shard != korea_day_text(F.col("event_timestamp"))


def export_quality_report(ev: DataFrame) -> DataFrame:
    """Per shard: rows, repeats, late rows, missing fields and repeated bag keys."""
    params = F.col("event_params")
    flags = {
        "late_rows": is_late(),
        "null_device": F.col("user_pseudo_id").isNull(),
        "null_event_name": F.col("event_name").isNull(),
        "no_session_id": ~has_key("event_params", "ga_session_id"),
        "null_or_empty_params": params.isNull() | (F.size(params) == 0),
        "repeated_key_rows": has_repeated_key("event_params") | has_repeated_key("user_properties"),
    }
    # Copies agree on every column, so the flags are equal within a digest.
    distinct_rows = (
        ev.select(
            "event_date",
            row_digest().alias("_digest"),
            *[F.coalesce(c, F.lit(False)).alias(n) for n, c in flags.items()],
        )
        .groupBy("event_date", "_digest", *flags)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return distinct_rows.groupBy("event_date").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        *[F.sum(F.when(F.col(n), F.col("copies")).otherwise(0)).alias(n) for n in flags],
    )


def duplicate_event_rows(ev: DataFrame) -> DataFrame:
    """Every row occurring more than once, with its number of copies."""
    return row_copies(ev, ["event_date", "event_timestamp", "user_pseudo_id", "event_name"]).where(F.col("copies") > 1)


def late_shard_rows(ev: DataFrame) -> DataFrame:
    """Rows per (shard date, Korea-time event date) where the two differ."""
    day = korea_day_text(F.col("event_timestamp"))
    return (
        ev.select("event_date", day.alias("event_day"))
        .where(F.col("event_date") != F.col("event_day"))
        .groupBy("event_date", "event_day")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn(
            "days_late",
            F.datediff(F.to_date("event_date", "yyyyMMdd"), F.to_date("event_day", "yyyyMMdd")).cast("int"),
        )
    )


def repeated_param_keys(ev: DataFrame) -> DataFrame:
    """Keys held by two or more elements of one bag, and rows where their values differ."""
    parts = []
    for bag in BAGS:
        elements = F.col(bag)
        keys = elements.getField("key")
        repeated = F.filter(
            F.array_distinct(keys), lambda k: F.size(F.filter(elements, lambda e: e.getField("key") == k)) > 1
        )
        found = ev.select(elements.alias("_bag"), repeated.alias("_keys")).where(F.size("_keys") > 0)
        key = F.col("key")
        values = F.transform(F.filter(F.col("_bag"), lambda e: e.getField("key") == key), lambda e: e.getField("value"))
        per_key = found.select(F.lit(bag).alias("bag"), F.explode("_keys").alias("key"), "_bag").select(
            "bag", "key", (F.size(F.array_distinct(values)) > 1).alias("_differs")
        )
        parts.append(per_key)
    both = parts[0].unionByName(parts[1])
    return both.groupBy("bag", "key").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_differs")).alias("differing_rows")
    )


def attribute_coverage_report(ev: DataFrame) -> DataFrame:
    """How often each key appears in each bag, and in which value slot."""
    parts = []
    for bag in BAGS:
        keys = F.col(bag).getField("key")
        elements = ev.select(F.posexplode(bag).alias("_pos", "_e"), keys.alias("_keys")).select(
            F.lit(bag).alias("bag"),
            F.col("_e.key").alias("key"),
            # The first element of a key in its row counts the row once.
            ((F.array_position("_keys", F.col("_e.key")) - 1) == F.col("_pos")).alias("_first"),
            F.col("_e.value.string_value").alias("_s"),
            F.col("_e.value.int_value").alias("_i"),
        )
        parts.append(elements)
    both = parts[0].unionByName(parts[1])
    total = ev.count()
    return (
        both.where(F.col("key").isNotNull())
        .groupBy("bag", "key")
        .agg(
            F.count_if(F.col("_first")).alias("rows"),
            F.count_if(F.col("_s").isNotNull()).alias("string_slot"),
            F.count_if(F.col("_i").isNotNull()).alias("int_slot"),
            F.count_if((F.col("_s").isNull() & F.col("_i").isNull()) | (F.col("_s") == F.lit(""))).alias(
                "empty_values"
            ),
        )
        .select(
            "bag",
            "key",
            "rows",
            (F.col("rows").cast("double") / F.lit(total)).alias("share"),
            "string_slot",
            "int_slot",
            "empty_values",
        )
    )
