"""Credit for sign-ups to every channel on the way to them.

A device's sessions, each with the channel that it came through, form paths.  A path ends
with a sign-up, or is lost where the sessions end.  Equal shares divide a sign-up among the
sessions of its path.

The other credit asks what would be lost without a channel.  The moves from
session to session make an absorbing Markov chain with the states start, one per channel,
converted and lost.  Taking a channel away sends its visitors to lost, and the
share of conversions that go with it is its effect.

The devices' paths are split and counted by Spark.  What remains is one row per pair of
channels that follow each other, whose chain is solved as linear equations: its size
depends on the number of campaigns, not of visitors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.config import MartConfig
from clickmart.functions.attributes import event_param_string
from clickmart.functions.keys import session_id
from clickmart.functions.rules import rule_condition
from clickmart.operators.joins import null_safe_left_join
from clickmart.operators.sequence import DEFAULT_CHUNK_ROWS, DEFAULT_HOT_KEY_ROWS, running_count, sequence_within
from clickmart.plans.tables import config, events

CHANNEL = ("source", "medium")
START, CONVERTED, LOST = "start", "converted", "lost"


def channel_sessions(ev: DataFrame, cfg: MartConfig) -> DataFrame:
    """``device``, ``sid``, ``began``, ``source``, ``medium`` and ``converted`` of every session.

    The channel is that of the earliest event; of several, the smallest pair with NULL last.
    """
    campaign = F.col("session_traffic_source_last_click.manual_campaign")
    source, medium, at = campaign["source"], campaign["medium"], F.col("event_timestamp")
    first = F.struct(at.isNull(), at.alias("at"), source.isNull(), source.alias("source"), medium.isNull(), medium.alias("medium"))
    signed_up = rule_condition(cfg.rule("purchase"), F.col("event_name"), event_param_string("page_title"))
    return (
        ev.select(F.col("user_pseudo_id").alias("device"), session_id().alias("sid"), first.alias("first"), signed_up.alias("met"))
        .where("device IS NOT NULL AND sid IS NOT NULL")
        .groupBy("device", "sid")
        .agg(F.min("first").alias("first"), F.coalesce(F.max("met"), F.lit(False)).alias("converted"))
        .select("device", "sid", F.col("first.at").alias("began"), "first.source", "first.medium", "converted")
    )


def _moves(steps: DataFrame) -> DataFrame:
    """``origin``, ``target`` (each a kind and a channel) and ``n`` for all moves of the paths."""
    state = lambda kind, prefix="": F.struct(
        F.lit(kind).alias("kind"), *((F.col(f"{prefix}{c}") if kind == "channel" else F.lit(None).cast("string")).alias(c) for c in CHANNEL)
    )
    own, following = state("channel"), state("channel", "next_")
    move = lambda origin, target: F.struct(origin.alias("origin"), target.alias("target"))
    after = (
        F.when(F.col("converted"), move(own, state(CONVERTED)))
        .when(F.col("seq_has_next"), move(own, following))
        .otherwise(move(own, state(LOST)))
    )
    begins = F.when(F.col("seq_pos") == 1, move(state(START), own))
    again = F.when(F.col("converted") & F.col("seq_has_next"), move(state(START), following))
    moves = steps.select(F.explode(F.array(after, begins, again)).alias("move")).where("move IS NOT NULL")
    return moves.groupBy("move.origin", "move.target").agg(F.count(F.lit(1)).alias("n"))


def removal_effects(moves: dict[tuple, int]) -> dict[tuple, float]:
    """The share of conversions lost without each channel, from the number of moves between states.

    States are (kind, source, medium).  The chance to convert without passing a channel is the
    chance to convert, less that of reaching the channel times that of converting from there.
    """
    place: dict[tuple, int] = {}
    for state in (state for move in moves for state in move):
        if state[0] == "channel":
            place.setdefault(state, len(place))
    size = len(place)
    # Row and column ``size`` stand for the start, which no move leads to.
    between, converts = np.zeros((size + 1, size + 1)), np.zeros(size + 1)
    leaving = np.zeros(size + 1)
    for (origin, target), n in moves.items():
        row = place.get(origin, size)
        leaving[row] += n
        if target in place:
            between[row, place[target]] += n
        elif target[0] == CONVERTED:
            converts[row] += n
    leaving = np.maximum(leaving, 1)
    visits = np.linalg.inv(np.eye(size + 1) - between / leaving[:, None])
    chance = visits @ (converts / leaving)
    if not chance[size] > 0:
        return dict.fromkeys(place, 0.0)
    reached = visits[size] / np.diag(visits)
    lost = np.clip(reached * chance / chance[size], 0, 1)
    return {channel: float(lost[k]) for channel, k in place.items()}


def multi_touch_attribution(
    ev: DataFrame, cfg: MartConfig, hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Sessions, equal-share credit, removal effect and removal credit per (source, medium).

    NULL is a channel name of its own.  Events without a device or session id belong to no session.
    Both credits add up to the number of converted paths; without any they are 0.
    """
    spark = ev.sparkSession
    sessions = channel_sessions(ev, cfg).checkpoint()
    order = ["began", "sid"]
    steps = sequence_within(sessions, "device", order, CHANNEL, hot_key_rows=hot_key_rows, chunk_rows=chunk_rows)
    moves = {(tuple(r.origin), tuple(r.target)): r.n for r in _moves(steps).collect()}
    effects = removal_effects(moves)
    converted = sum(n for (_, target), n in moves.items() if target[0] == CONVERTED)
    total = sum(effects.values())
    rows = [(s, m, e, converted * e / total if total else 0.0) for (_, s, m), e in effects.items()]
    removal = spark.createDataFrame(rows, "source string, medium string, removal_effect double, removal_credit double")

    # A path's number is that of the sign-ups before it.
    numbered = running_count(steps, "device", [*order, *CHANNEL], "converted", "ended")
    path = F.col("ended") - F.col("converted").cast("long")
    in_path = Window.partitionBy("device", "path")
    shares = (
        numbered.withColumn("path", path)
        .groupBy("device", "path", *CHANNEL)
        .agg(F.count(F.lit(1)).alias("n"), F.max("converted").alias("converted"))
        .select(*CHANNEL, "n", F.when(F.max("converted").over(in_path), F.col("n") / F.sum("n").over(in_path)).alias("share"))
    )
    credit = shares.groupBy(*CHANNEL).agg(F.sum("n").alias("sessions"), F.coalesce(F.sum("share"), F.lit(0.0)).alias("linear_credit"))
    return null_safe_left_join(credit, removal, CHANNEL).select(*CHANNEL, "sessions", "linear_credit", "removal_effect", "removal_credit")


def multi_touch_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Credit for the sign-ups in ``root``'s export."""
    return multi_touch_attribution(events(spark, root), config(spark, root))
