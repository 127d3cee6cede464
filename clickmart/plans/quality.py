"""Data-quality reports over the raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators import quality
from clickmart.plans.tables import events


def export_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-shard health of the raw export."""
    return quality.export_quality_report(events(spark, root))


def duplicate_event_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the export occurring more than once."""
    return quality.duplicate_event_rows(events(spark, root))


def late_shard_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows sitting in a shard other than their Korea-time date."""
    return quality.late_shard_rows(events(spark, root))


def repeated_param_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Attribute keys repeated within one bag."""
    return quality.repeated_param_keys(events(spark, root))


def attribute_coverage_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Presence and value slots of every attribute key."""
    return quality.attribute_coverage_report(events(spark, root))
