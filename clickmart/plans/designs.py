"""Which policy designs visitors choose, and how often a sign-up follows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.config import MartConfig
from clickmart.functions.attributes import bag_string, event_param_string
from clickmart.functions.keys import session_key
from clickmart.functions.rules import event_meets
from clickmart.functions.text import funnel_insurance_name
from clickmart.operators.columns import EVENT_MART_ATTRIBUTES
from clickmart.plans.tables import config, events

DESIGN_ATTRIBUTES = {name: place for name, place in EVENT_MART_ATTRIBUTES.items() if name.startswith("insu_")}


def policy_design_conversion(ev: DataFrame, cfg: MartConfig) -> DataFrame:
    """Sessions per product and chosen design value, and those that signed up afterwards.

    A sign-up counts for a choice made before it or at the same time, whatever
    its product.  Rows without a product name form a group of their own.
    """
    rows = ev.where(F.col("user_pseudo_id").isNotNull()).withColumn("session_key", session_key())
    product = funnel_insurance_name(event_param_string("page_title"))
    values = F.array(
        *(F.struct(F.lit(name).alias("attribute"), bag_string(*place).alias("value")) for name, place in DESIGN_ATTRIBUTES.items())
    )
    choices = (
        rows.select("session_key", "event_timestamp", F.nullif(product, F.lit("")).alias("insurance_name"), F.explode(values).alias("v"))
        .select("session_key", "event_timestamp", "insurance_name", "v.*")
        .where(F.col("value").isNotNull())
        .groupBy("insurance_name", "attribute", "value", "session_key")
        .agg(F.min("event_timestamp").alias("chosen"))
    )
    signups = rows.where(event_meets(cfg.rule("purchase"))).groupBy("session_key").agg(F.max("event_timestamp").alias("signed_up"))
    return (
        choices.join(signups, "session_key", "left")
        .groupBy("insurance_name", "attribute", "value")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("signed_up") >= F.col("chosen")).alias("signup_sessions"),
        )
        .withColumn("signup_rate", F.col("signup_sessions") / F.col("sessions"))
    )


def policy_design_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    """Design choices and sign-ups over ``root``'s export."""
    return policy_design_conversion(events(spark, root), config(spark, root))
