"""Graph jobs: identity clusters across devices, logins and customer numbers; page importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.functions.attributes import user_property
from clickmart.operators.graph import connected_components, pagerank
from clickmart.plans.reports import page_transitions
from clickmart.plans.tables import events


def _node(prefix: str, value) -> F.Column:
    return F.when(value.isNotNull() & (value != F.lit("")), F.concat(F.lit(prefix), value))


def identifiers() -> list[F.Column]:
    """An event's device ``d``, login id ``u`` and customer number ``m`` as nodes; NULL where it has none."""
    return [
        _node("d:", F.col("user_pseudo_id")).alias("d"),
        _node("u:", F.col("user_id")).alias("u"),
        _node("m:", user_property("up_mid")).alias("m"),
    ]


def identity_stitching(ev: DataFrame) -> DataFrame:
    """Person clusters: devices, login ids and customer numbers seen together.

    Nodes are ``d:<device>``, ``u:<login id>`` and ``m:<customer number>``;
    every row links the nodes it carries.  ``cluster_id`` is the smallest
    node of the connected component, ``cluster_size`` its node count.
    """
    rows = ev.select(*identifiers()).distinct()
    nodes = rows.select(F.explode(F.array("d", "u", "m")).alias("node")).where(F.col("node").isNotNull()).distinct()
    pairs = F.array(
        F.struct(F.col("d").alias("src"), F.col("u").alias("dst")),
        F.struct(F.col("d").alias("src"), F.col("m").alias("dst")),
        F.struct(F.col("u").alias("src"), F.col("m").alias("dst")),
    )
    edges = (
        rows.select(F.explode(pairs).alias("e"))
        .select("e.src", "e.dst")
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )
    clusters = connected_components(nodes, edges)
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "component").select(
        "node", F.col("component").alias("cluster_id"), "cluster_size"
    )


def page_graph_rank(ev: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of page titles over observed title-to-title moves (self-moves dropped)."""
    moves = page_transitions(ev).where(F.col("from_title") != F.col("to_title"))
    edges = moves.select(
        F.col("from_title").alias("src"), F.col("to_title").alias("dst"), F.col("transitions").alias("weight")
    )
    ranks = pagerank(edges, damping)
    # One row per title in the graph.
    order = Window.partitionBy().orderBy(F.col("rank").desc(), F.col("node"))
    return ranks.select(
        F.col("node").alias("page_title"),
        F.col("rank").alias("rank_score"),
        F.row_number().over(order).cast("int").alias("position"),
    )


def identity_stitching_job(spark: SparkSession, root: str) -> DataFrame:
    """Person clusters over ``root``'s export."""
    return identity_stitching(events(spark, root))


def page_graph_rank_job(spark: SparkSession, root: str) -> DataFrame:
    """Page title importance over ``root``'s export."""
    return page_graph_rank(events(spark, root))
