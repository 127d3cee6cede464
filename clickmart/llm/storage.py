"""Intermediate results kept in the folder that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

#: Spark setting that frees a query's shuffle files as soon as the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path for a new folder under the session's shared checkpoint folder."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{shared.rstrip('/')}/{purpose}-{uuid4().hex}"


def run_freeing_shuffles(spark: SparkSession, job) -> None:
    """Calls ``job()``; shuffle files of the queries in it go when they end."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        job()
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder once and read back.

    Cuts the lineage, so that a lost executor never repeats what came before,
    and keeps several readers of one result from computing it again.
    """
    spark = df.sparkSession
    folder = new_folder(spark, purpose)
    run_freeing_shuffles(spark, lambda: df.write.parquet(folder))
    return spark.read.schema(df.schema).parquet(folder)
