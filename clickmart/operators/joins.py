"""Join helpers and the n-th page of a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.rules import is_page_view


def null_safe_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` where NULL matches NULL (grain columns may be NULL)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(r[f"_r_{k}"])
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def join_spread(rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner", salts: int = 32) -> DataFrame:
    """Inner or left join of raw rows with one row per ``key``, where a hot key's rows meet it in ``salts`` places.

    Grouping by ``key`` afterwards combines rows before they travel again.  A
    plain join would leave all rows of a key in one task for the grouping.
    """
    salt = F.pmod(F.xxhash64(*rows.columns), F.lit(salts))
    copies = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return rows.withColumn("_salt", salt).join(copies, [key, "_salt"], how).drop("_salt")


def nth_page_url(rows: DataFrame, grain: Sequence[str], n: int, name: str) -> DataFrame:
    """The ``n``-th page-view URL (column ``url``) per group, by time then URL.

    A filter on ``row_number() == n`` lets Spark cut each group to ``n`` rows
    on the map side (a window group limit), so even a huge group shuffles only
    a few rows.
    """
    w = Window.partitionBy(*grain).orderBy("event_timestamp", "url")
    return (
        rows.where(is_page_view() & F.col("url").isNotNull())
        .select(*grain, "event_timestamp", "url")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == F.lit(n))
        .select(*grain, F.col("url").alias(name))
    )
