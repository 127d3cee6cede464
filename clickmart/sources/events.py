"""Scans of the nested event export and of the small config tables.

The export is always read with the declared schema: Parquet files of a day's
shard may disagree on nullability or carry extra fields, and partition values
such as ``20261105`` must stay text rather than be inferred as integers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmart.config import KpiRule, MartConfig
from clickmart.schema import (
    AUTO_EVENT_NAMES_SCHEMA,
    EVENT_SCHEMA,
    KPI_RULES_SCHEMA,
    LIVE_SCHEMA,
    schema_problems,
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _read_declared(spark: SparkSession, path: str, schema: StructType, validate: bool) -> DataFrame:
    if validate:
        problems = schema_problems(spark.read.parquet(path).schema, schema)
        if problems:
            raise ValueError(f"{path}: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


def read_events(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """The nested event export at ``path`` with the declared twelve columns.

    With ``validate`` the stored schema is checked first (footer metadata only)
    and a missing or mistyped column raises instead of reading as NULL.
    """
    return _read_declared(spark, path, EVENT_SCHEMA, validate)


def read_daily_shard(spark: SparkSession, path: str, day: str, validate: bool = True) -> DataFrame:
    """Only shard ``day`` (``yyyyMMdd`` text) of the export.

    The equality on ``event_date`` prunes partitions of a table stored by
    shard date and is pushed to the Parquet reader otherwise; late rows belong
    to the shard they sit in, not to the day they happened.
    """
    if len(day) != 8 or not day.isdigit():
        raise ValueError(f"day must be yyyyMMdd text, got {day!r}")
    return read_events(spark, path, validate).where(F.col("event_date") == F.lit(day))


def read_live_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LIVE_SCHEMA).parquet(path)


def read_kpi_rules(spark: SparkSession, path: str) -> tuple[KpiRule, ...]:
    """KPI and funnel rules, in rule id order."""
    df = _read_declared(spark, path, KPI_RULES_SCHEMA, True)
    rows = df.collect()
    rows.sort(key=lambda r: r["rule_id"])
    return tuple(
        KpiRule(
            name=r["rule_name"],
            event_name_like=r["event_name_like"],
            page_title_like=r["page_title_like"],
            page_view_only=bool(r["page_view_only"]),
            metric_suffix=r["metric_suffix"],
            kind=r["rule_kind"],
        )
        for r in rows
    )


def read_auto_event_names(spark: SparkSession, path: str) -> tuple[str, ...]:
    df = _read_declared(spark, path, AUTO_EVENT_NAMES_SCHEMA, True)
    return tuple(sorted(r["event_name"] for r in df.collect()))


def load_mart_config(spark: SparkSession, root: str, as_of: dt.date | None = None) -> MartConfig:
    """Mart config from the ``kpi_rules`` and ``auto_event_names`` tables in ``root``."""
    rules = read_kpi_rules(spark, table_path(root, "kpi_rules"))
    funnel = [r for r in rules if r.kind == "funnel" and r.page_title_like]
    excluded = read_auto_event_names(spark, table_path(root, "auto_event_names"))
    base = MartConfig(kpi_rules=rules, excluded_events=excluded, as_of=as_of)
    if funnel:
        base = MartConfig(rules, funnel[0].page_title_like, excluded, as_of)
    return base
