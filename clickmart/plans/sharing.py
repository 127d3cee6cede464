"""A copy of the export for analysts, with pseudonyms in place of personal ids."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.text import strip_url_query
from clickmart.plans.tables import events
from clickmart.schema import EVENT_COLUMNS, EVENT_SCHEMA
from clickmart.sources.sinks import replace_partitioned, storage_location

URL_PARAMETERS = ("page_location", "page_referrer")


def keyed_hash(value: Column, key: bytes) -> Column:
    """HMAC-SHA-256 of a text in hexadecimal; without ``key`` it cannot be computed from a known text."""
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    pad = lambda byte: F.lit(bytearray(b ^ byte for b in block))
    inner = F.unhex(F.sha2(F.concat(pad(0x36), value.cast("binary")), 256))
    return F.sha2(F.concat(pad(0x5C), inner), 256)


def _with_text(entry: Column, text: Column) -> Column:
    """A bag entry with another string value."""
    return entry.withField("value", entry["value"].withField("string_value", text))


def pseudonymised_export(ev: DataFrame, key: bytes) -> DataFrame:
    """Every event with its device, login id and customer number replaced, and page URLs without queries.

    Equal ids get equal pseudonyms under one key; NULL and '' stay.  Spark shows
    values derived from the key in query plans, so keep its event logs private.
    """
    pseudonym = lambda c: F.when(c == "", c).otherwise(keyed_hash(c, key))
    text = lambda entry: entry["value"]["string_value"]
    params = F.transform(
        "event_params", lambda e: F.when(e["key"].isin(*URL_PARAMETERS), _with_text(e, strip_url_query(text(e)))).otherwise(e)
    )
    properties = F.transform(
        "user_properties", lambda e: F.when(e["key"] == "up_mid", _with_text(e, pseudonym(text(e)))).otherwise(e)
    )
    return ev.withColumns(
        {
            "user_pseudo_id": pseudonym(F.col("user_pseudo_id")),
            "user_id": pseudonym(F.col("user_id")),
            "event_params": params,
            "user_properties": properties,
        }
    )


def pseudonymised_export_job(spark: SparkSession, root: str, key: bytes | None = None, out: str | None = None) -> DataFrame:
    """Store the copy by shard date and read it back.

    Without ``key`` a new one is drawn and forgotten, so the copy links to no other.
    """
    out = out or storage_location(spark, "pseudonymised_export", root)
    replace_partitioned(pseudonymised_export(events(spark, root), key or secrets.token_bytes(32)), out, "event_date")
    return spark.read.schema(EVENT_SCHEMA).parquet(out).select(*EVENT_COLUMNS)
