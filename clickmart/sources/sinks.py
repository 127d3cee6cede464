"""Storing marts and tables.

Dated marts are partitioned by ``current_date``.  A build replaces the stored rows
of the dates it stands for, also where it has no rows for them now, and leaves
every other date alone.  Tables that stand for a whole export are replaced whole.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Spark setting for the files that a task of a partitioned write holds open; with none, it sorts its rows first.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: Spark setting for the longest method, in bytes, that it generates for a stage; beyond it, small methods do the work.
METHOD_BYTES = "spark.sql.codegen.hugeMethodLimit"


@contextmanager
def _set_within(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def _unsorted(spark: SparkSession, files: int = 64) -> Iterator[None]:
    """Writes within send rows straight to their partition's file.

    Sorting whole events by date would spill most of a large export.  A task that meets
    more than ``files`` partitions sorts only the rows of the others.
    """
    with _set_within(spark, OPEN_FILES, files):
        yield


@contextmanager
def write_settings(spark: SparkSession, method_bytes: int = 5000) -> Iterator[None]:
    """Writes within do not sort rows by date, and compute wide rows in small methods.

    A method that looks up dozens of attributes is so long that the JVM runs it slowly for most of a scan.
    Writes from several threads need one block around all of them, as the settings are the session's.
    """
    with _unsorted(spark), _set_within(spark, METHOD_BYTES, method_bytes):
        yield


def write_partitioned(df: DataFrame, path: str, partition_by: str | list[str]) -> None:
    """Overwrite only the partitions present in ``df``; keep the others."""
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    with write_settings(df.sparkSession):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*cols)
            .parquet(path)
        )


def replace_partitioned(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace the whole table at ``path``, also partitions that ``df`` has no rows for."""
    with _unsorted(df.sparkSession):
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_by).parquet(path)


def _files(spark: SparkSession, path: str, date: dt.date) -> set[str]:
    return set(spark.read.parquet(f"{path}/current_date={date}").inputFiles())


def write_dated_mart(df: DataFrame, path: str, first: dt.date, last: dt.date | None = None) -> None:
    """Store a mart's rows for the build dates ``first`` to ``last`` (column ``current_date``).

    New rows are computed before old ones go, so a build that fails leaves the stored dates as they
    were.  Dates in between without new rows are emptied last.  A run that stops part-way can be
    repeated.
    """
    spark = df.sparkSession
    try:
        stored = spark.read.parquet(path).select("current_date").distinct()
        rows = stored.where(F.col("current_date").cast("date").between(first, last or first)).collect()
    except AnalysisException:  # nothing is stored yet
        rows = []
    old = {row[0]: _files(spark, path, row[0]) for row in rows}
    write_partitioned(df, path, "current_date")
    for date, files in old.items():
        if files & _files(spark, path, date):
            df.drop("current_date").limit(0).write.mode("overwrite").parquet(f"{path}/current_date={date}")


def read_dated_mart(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored dated mart back with its own column order and types."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def storage_location(spark: SparkSession, job: str, source: str) -> str:
    """Default folder for a job's stored output, under the session's warehouse.

    The folder is fixed per job and input, so a rerun over the same input
    replaces or resumes its own output rather than starting a new one.
    """
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{base}/clickmart/{job}-{tag}"
