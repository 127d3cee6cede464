"""What led people to sign up, over all of their sessions and devices.

A person's rows are first summed up by time, so that what is left has one row per moment.  A running
maximum then tells at each moment what came last before it: a campaign, or the start of a
chain of steps.  People with very many moments are split, and the maximum is carried over.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.config import MartConfig
from clickmart.functions.attributes import event_param_string
from clickmart.functions.rules import event_meets
from clickmart.functions.text import funnel_insurance_name
from clickmart.functions.time import MICROS
from clickmart.operators.sequence import DEFAULT_CHUNK_ROWS, DEFAULT_HOT_KEY_ROWS, assign_chunks, running
from clickmart.plans.persons import identified, people_of
from clickmart.plans.tables import config, events

STAGES = ("detail_view", "application", "purchase")
AT = "event_timestamp"


def last_campaign_attribution(
    ev: DataFrame, cfg: MartConfig, hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Every sign-up with the last campaign that brought the person, in that session or any before it.

    A sign-up is a person and a time.  Of campaigns at the same time the smallest counts, NULL last.
    Without any campaign so far its columns are NULL.
    """
    campaign = F.col("session_traffic_source_last_click.manual_campaign")
    source, medium, name = campaign["source"], campaign["medium"], campaign["campaign_name"]
    named = F.struct(
        source.alias("source"), medium.isNull(), medium.alias("medium"), name.isNull(), name.alias("campaign")
    )
    summed = [F.min("campaign").alias("campaign"), F.max("signed_up").alias("signed_up")]
    moments = (
        identified(ev)
        .select("node", AT, F.when(source != "", named).alias("campaign"), event_meets(cfg.rule("purchase")).alias("signed_up"))
        .where("signed_up OR campaign IS NOT NULL")
        .groupBy("node", AT)
        .agg(*summed)
        .join(people_of(ev), "node")
        .groupBy("person_id", AT)
        .agg(*summed)
        .checkpoint()
    )
    chunked, _ = assign_chunks(moments, "person_id", AT, hot_key_rows, chunk_rows)
    brought = F.when(F.col("campaign").isNotNull(), F.struct(AT, "campaign"))
    return (
        running(chunked, "person_id", [AT], brought, "last", largest=True)
        .where("signed_up")
        .select(
            "person_id",
            F.col(AT).alias("signup_timestamp"),
            "last.campaign.source",
            "last.campaign.medium",
            "last.campaign.campaign",
            F.col(f"last.{AT}").alias("campaign_timestamp"),
        )
    )


def shortest_chains(
    moments: DataFrame,
    key: Sequence[str],
    stages: Sequence[str],
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Per ``key`` the shortest time in which each of ``stages`` follows the ones before it, NULL if it never does.

    ``moments`` has one row per key and ``event_timestamp``, with a flag for each stage.  A chain is
    shortest if it starts as late as possible, so each moment needs only the latest start of a chain that
    reached the stage before.
    """
    chains, _ = assign_chunks(moments, key, AT, hot_key_rows, chunk_rows)
    start = F.col(AT)
    for k, stage in enumerate(stages):
        chains = chains.withColumn(f"_start{k}", F.when(F.col(stage), start))
        if k + 1 < len(stages):
            chains = running(chains, key, [AT], F.col(f"_start{k}"), f"_reached{k}", largest=True, before=True)
            start = F.col(f"_reached{k}")
    return chains.groupBy(*key).agg(*[F.min(F.col(AT) - F.col(f"_start{k}")).alias(stage) for k, stage in enumerate(stages)])


def timed_signup_funnel(
    ev: DataFrame,
    cfg: MartConfig,
    limit: dt.timedelta = dt.timedelta(days=7),
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """People who go from a product's detail page to its application and sign-up, in that order and within ``limit``.

    Three rows per product: the people who reach the stage, their share of those at the first, and the mean
    of their shortest times to it.
    """
    product = funnel_insurance_name(event_param_string("page_title")).alias("insurance_name")
    met = [F.max(stage).alias(stage) for stage in STAGES]
    moments = (
        identified(ev)
        .select("node", product, AT, *[event_meets(cfg.rule(stage)).alias(stage) for stage in STAGES])
        .where(F.col("insurance_name") != "")
        .where(" OR ".join(STAGES))
        .groupBy("node", "insurance_name", AT)
        .agg(*met)
        .join(people_of(ev), "node")
        .groupBy("person_id", "insurance_name", AT)
        .agg(*met)
        .checkpoint()
    )
    took = shortest_chains(moments, ["person_id", "insurance_name"], STAGES, hot_key_rows, chunk_rows)
    most = F.lit(limit // dt.timedelta(microseconds=1))
    stages = F.array(
        *[F.struct(F.lit(k).cast("long").alias("stage"), F.lit(s).alias("stage_name"), F.col(s).alias("took")) for k, s in enumerate(STAGES, 1)]
    )
    in_time = F.when(F.col("took") <= most, F.col("took"))
    per_stage = (
        took.select("insurance_name", F.inline(stages))
        .groupBy("insurance_name", "stage", "stage_name")
        .agg(F.count(in_time).alias("persons"), (F.avg(in_time) / F.lit(MICROS)).alias("avg_seconds"))
    )
    first = per_stage.where("stage = 1").select("insurance_name", F.col("persons").alias("_first"))
    share = F.when(F.col("_first") > 0, F.col("persons") / F.col("_first"))
    return per_stage.join(first, "insurance_name").select(
        "insurance_name", "stage", "stage_name", "persons", share.alias("share_of_first"), "avg_seconds"
    )


# ---------------------------------------------------------------- jobs over a folder of tables


def last_campaign_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups in ``root``'s export with the campaign that each is credited to."""
    return last_campaign_attribution(events(spark, root), config(spark, root))


def timed_signup_funnel_job(spark: SparkSession, root: str, limit: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """The way to a sign-up per product of ``root``'s export."""
    return timed_signup_funnel(events(spark, root), config(spark, root), limit)
