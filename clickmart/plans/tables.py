"""Loading the export and its config from a folder of Parquet tables.

Jobs take ``root``, a folder holding ``web_events``, ``live_events``,
``kpi_rules`` and ``auto_event_names`` as ``<name>.parquet``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickmart.config import MartConfig
from clickmart.sources.events import load_mart_config, read_events, table_path


def events(spark: SparkSession, root: str) -> DataFrame:
    """The export of ``root``, checked against the declared schema."""
    return read_events(spark, table_path(root, "web_events"))


def config(spark: SparkSession, root: str, as_of: dt.date | None = None) -> MartConfig:
    return load_mart_config(spark, root, as_of)
