"""Graph jobs: identity clusters against SQL closure, PageRank against numpy."""

from __future__ import annotations

from pathlib import Path

import numpy as np

from clickmart.operators.graph import connected_components, pagerank
from clickmart.plans import graphs
from clickmart.plans.reports import page_transitions
from clickmart.plans.tables import events
from tests.oracle import assert_matches_sql

SQL_DIR = Path(graphs.__file__).parent


def test_identity_stitching_matches_sql(spark, root):
    df = graphs.identity_stitching_job(spark, root)
    assert_matches_sql(df, root, (SQL_DIR / "identity_stitching.sql").read_text())


def test_components_of_a_long_chain(spark):
    # A made-up path graph, numbered so that the minimum sits at one end.
    n = 40
    names = [f"n{i:03d}" for i in range(n)]
    edges = spark.createDataFrame([(names[i + 1], names[i]) for i in range(n - 1)] + [("x", "y")], "src string, dst string")
    nodes = spark.createDataFrame([(x,) for x in names + ["x", "y", "lonely"]], "node string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert all(got[x] == "n000" for x in names)
    assert got["x"] == got["y"] == "x"
    assert got["lonely"] == "lonely"


def _numpy_pagerank(edges, damping=0.85):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = (1 - damping) / n + damping * (m @ r + r[dangling].sum() / n)
    return dict(zip(nodes, r))


def test_page_graph_rank_matches_power_iteration(spark, sf001):
    ev = events(spark, sf001)
    moves = [
        (r["from_title"], r["to_title"], r["transitions"])
        for r in page_transitions(ev).collect()
        if r["from_title"] != r["to_title"]
    ]
    expected = _numpy_pagerank(moves)
    got = graphs.page_graph_rank(ev).collect()
    assert len(got) == len(expected)
    assert abs(sum(r["rank_score"] for r in got) - 1.0) < 1e-9
    for r in got:
        assert abs(r["rank_score"] - expected[r["page_title"]]) < 1e-9
    ordered = sorted(got, key=lambda r: r["position"])
    assert [r["position"] for r in ordered] == list(range(1, len(got) + 1))
    assert all(a["rank_score"] >= b["rank_score"] for a, b in zip(ordered, ordered[1:]))


def test_pagerank_with_a_dangling_node(spark):
    # Made-up weighted graph where "c" has no out-edges.
    edges = [("a", "b", 2), ("a", "c", 1), ("b", "a", 1), ("b", "c", 3)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    expected = _numpy_pagerank(edges)
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-9
