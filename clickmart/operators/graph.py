"""Graph algorithms as iterative DataFrame jobs.

Each iteration is a handful of joins and aggregates; lineage is cut with
``checkpoint()``, which writes to the session's checkpoint folder (a shared
location on a cluster), so a lost executor recomputes one iteration at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
        edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    )
    return both.where(F.col("a") != F.col("b")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """``node``, ``component``: the smallest node (binary string order) of its component.

    Min-label propagation with pointer jumping: every round each node takes
    the smallest label among itself and its neighbours, then the label of its
    label.  Labels only decrease and stay inside the component, and a round
    that changes nothing leaves each component labelled by its minimum.
    Rounds grow with the logarithm of the component diameter in practice;
    neighbour minima are partial aggregates, so a hub node with millions of
    links is combined map-side.
    """
    adj = _undirected(edges).checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).distinct().checkpoint()
    rounds = 0
    while True:
        rounds += 1
        nbr = (
            adj.join(labels, adj["b"] == labels["node"])
            .groupBy(adj["a"].alias("node"))
            .agg(F.min("label").alias("_nbr"))
        )
        hooked = labels.join(nbr, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_nbr"), F.col("label"))).alias("label")
        )
        parent = hooked.select(F.col("node").alias("_p"), F.col("label").alias("_pl"))
        jumped = hooked.join(parent, hooked["label"] == parent["_p"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label")
        )
        jumped = jumped.checkpoint() if rounds % checkpoint_every == 0 else jumped
        changed = (
            jumped.alias("n")
            .join(labels.alias("o"), "node")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, check_every: int = 5
) -> DataFrame:
    """``node``, ``rank``: the PageRank fixed point of a weighted directed graph.

    ``edges`` holds ``src``, ``dst``, ``weight``; nodes are every endpoint.
    Rank flows along out-edges in proportion to weight, the rank of nodes
    without out-edges is spread evenly over all nodes, and ``1 - damping`` is
    spread evenly as teleport.

    Because dangling rank and teleport are both spread uniformly, the fixed
    point is the normalised solution of ``x = damping * M x + (1 - damping) / N``
    where ``M`` simply has no column for dangling nodes.  That iteration needs
    no global sum, so each step is one join and one aggregate (edge flow and
    a teleport row per node summed together); the vector is normalised once
    at the end.  Iterates until the
    L1 change over ``check_every`` steps is below ``tol``.
    """
    edges = edges.checkpoint()  # read several times below
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    norm = (
        edges.join(out_w, "src")
        .select(F.col("src").alias("node"), "dst", (F.lit(damping) * F.col("weight") / F.col("_out")).alias("p"))
        .repartition("node")
        .checkpoint()
    )
    nodes = (
        edges.select(F.col("src").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
        .repartition("node")
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    seeds = nodes.select("node", F.lit((1 - damping) / n).alias("_m"))
    x = nodes.select("node", F.lit(1.0 / n).alias("x")).checkpoint()
    while True:
        current = x
        for _ in range(check_every):
            # Flow along edges plus one teleport row per node, summed per node.
            flow = current.join(norm, "node").select(
                F.col("dst").alias("node"), (F.col("x") * F.col("p")).alias("_m")
            )
            current = flow.unionByName(seeds).groupBy("node").agg(F.sum("_m").alias("x"))
        current = current.checkpoint()
        delta = current.alias("c").join(x.alias("o"), "node").agg(F.sum(F.abs(F.col("c.x") - F.col("o.x")))).first()[0]
        x = current
        if delta < tol:
            break
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))
