"""Credit of channels against paths followed one by one."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from clickmart.plans import attribution
from clickmart.plans.tables import config, events

SESSIONS = """
WITH rules AS (SELECT * FROM '{root}/kpi_rules.parquet' WHERE rule_name = 'purchase'), rows AS (
    SELECT user_pseudo_id AS device, event_timestamp AS t,
        list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS sid,
        session_traffic_source_last_click.manual_campaign.source AS source,
        session_traffic_source_last_click.manual_campaign.medium AS medium,
        event_name LIKE (SELECT event_name_like FROM rules) AS by_name,
        list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value LIKE (SELECT page_title_like FROM rules) AS by_title,
        event_name = 'page_view' OR NOT (SELECT page_view_only FROM rules) AS by_kind
    FROM '{root}/web_events.parquet'
)
SELECT device, sid, source, medium,
    max(coalesce(by_kind AND (by_name OR (SELECT event_name_like IS NULL FROM rules))
        AND (by_title OR (SELECT page_title_like IS NULL FROM rules)), false)) OVER session AS converted,
    min(t) OVER session AS began
FROM rows WHERE device IS NOT NULL AND sid IS NOT NULL
WINDOW session AS (PARTITION BY device, sid)
QUALIFY row_number() OVER (PARTITION BY device, sid ORDER BY t, source NULLS LAST, medium NULLS LAST) = 1
ORDER BY device, began, sid
"""


def chance(moves: Counter, without=None) -> float:
    """The chance to convert, by equations for every state."""
    states = sorted({a for a, _ in moves}, key=repr)
    place = {s: k for k, s in enumerate(states)}
    left, right = np.eye(len(states)), np.zeros(len(states))
    for (a, b), n in moves.items():
        share = n / sum(m for (c, _), m in moves.items() if c == a)
        if b == "converted":
            right[place[a]] += share
        elif b in place and b != without:
            left[place[a], place[b]] -= share
    return float(np.linalg.solve(left, right)[place["start"]])


def plain_credit(sessions: list[tuple]) -> dict[tuple, tuple]:
    paths, by_device = [], defaultdict(list)
    for device, _, source, medium, converted, _ in sessions:
        by_device[device].append((source, medium))
        if converted:
            paths.append((by_device.pop(device), "converted"))
    paths += [(path, "lost") for path in by_device.values()]
    moves, linear, counts = Counter(), Counter(), Counter()
    for path, end in paths:
        moves.update(zip(["start", *path], [*path, end]))
        counts.update(path)
        linear.update({c: path.count(c) / len(path) for c in set(path)} if end == "converted" else {})
    whole, converted = chance(moves), sum(end == "converted" for _, end in paths)
    effects = {c: 1 - chance(moves, c) / whole if whole else 0.0 for c in counts}
    total = sum(effects.values())
    return {c: (n, linear[c], effects[c], converted * effects[c] / total if total else 0.0) for c, n in counts.items()}


@pytest.mark.parametrize("hot_key_rows", [None, 20])
def test_credit_equals_paths_followed_one_by_one(spark, root, hot_key_rows):
    expected = plain_credit(duckdb.sql(SESSIONS.format(root=root)).fetchall())
    found = attribution.multi_touch_attribution(events(spark, root), config(spark, root), hot_key_rows, 10).collect()
    assert {(r.source, r.medium) for r in found} == expected.keys() and len(found) == len(expected)
    for r in found:
        assert tuple(r)[2:] == pytest.approx(expected[r.source, r.medium], abs=1e-9)


def test_effects_on_a_small_chain():
    a, b, start = ("channel", "a", None), ("channel", "b", "x"), ("start", None, None)
    # Two of four paths convert: a, a-b; lost: b, b.
    moves = {(start, a): 2, (a, ("converted", None, None)): 1, (a, b): 1, (b, ("converted", None, None)): 1}
    moves |= {(start, b): 2, (b, ("lost", None, None)): 2}
    # From b a third converts, from a 1/2 + 1/6; in all 1/3 + 1/6.
    assert attribution.removal_effects(moves) == pytest.approx({a: 1 - (1 / 6) / (1 / 2), b: 1 - (1 / 4) / (1 / 2)})


def test_without_conversions(spark, odd):
    ev = events(spark, odd).where("event_name = 'scroll'")
    found = attribution.multi_touch_attribution(ev, config(spark, odd)).collect()
    assert found and all(tuple(r)[3:] == (0.0, 0.0, 0.0) for r in found)
    assert attribution.multi_touch_attribution(ev.limit(0), config(spark, odd)).count() == 0
