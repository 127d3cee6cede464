"""Approximate queries within their error bounds of exact DuckDB answers."""

from __future__ import annotations

import pandas as pd

from clickmart.plans import approx
from tests.oracle import run_sql

P_TITLE = "list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value"
SK = (
    "user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1]"
    ".value.int_value AS VARCHAR), '')"
)


def test_daily_users_within_three_percent(spark, root):
    got = {r["day"]: r for r in approx.approx_daily_users_job(spark, root).collect()}
    _, exact = run_sql(
        root,
        "SELECT DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER) AS day, "
        "count(DISTINCT user_pseudo_id), count(DISTINCT user_pseudo_id || coalesce(user_id, '')) "
        "FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1",
    )
    assert len(got) == len(exact)
    for day, devices, keys in exact:
        assert abs(got[day]["devices"] - devices) <= 0.03 * devices
        assert abs(got[day]["user_keys"] - keys) <= 0.03 * keys


def test_quantiles_within_rank_error(spark, root):
    got = {r["platform"]: r for r in approx.approx_session_duration_quantiles_job(spark, root).collect()}
    _, rows = run_sql(
        root,
        f"SELECT platform, (max(event_timestamp) - min(event_timestamp)) / 1e6 FROM web_events "
        f"WHERE user_pseudo_id IS NOT NULL GROUP BY platform, {SK}",
    )
    lengths = pd.DataFrame(rows, columns=["platform", "length"])
    for platform, group in lengths.groupby("platform"):
        values = sorted(group["length"])
        n = len(values)
        assert got[platform]["sessions"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[platform][col]
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            # Some rank in [lo, hi] of the returned value lies within (q +/- 0.01) n.
            assert hi >= (q - 0.01) * n - 1 and lo <= (q + 0.01) * n + 1


def test_top_pages_meet_bounds(spark, root):
    got = {r["page_title"]: r["views_estimate"] for r in approx.approx_top_pages_job(spark, root).collect()}
    _, rows = run_sql(
        root,
        f"SELECT {P_TITLE} AS t, count(*) FROM web_events WHERE event_name = 'page_view' AND {P_TITLE} IS NOT NULL "
        "GROUP BY 1",
    )
    total = sum(n for _, n in rows)
    exact = dict(rows)
    for title, n in exact.items():
        if n >= 0.01 * total:
            assert title in got
    for title, est in got.items():
        assert exact[title] >= 0.005 * total
        assert abs(est - exact[title]) <= 0.001 * total
