"""The way to a sign-up, over sessions and devices."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from clickmart.plans import journeys
from clickmart.plans.tables import config, events
from tests.oracle import assert_matches_sql, normalize

SQL_DIR = Path(journeys.__file__).parent


@pytest.mark.parametrize("name", ["last_campaign_attribution", "timed_signup_funnel"])
def test_matches_sql(spark, root, name):
    assert_matches_sql(getattr(journeys, f"{name}_job")(spark, root), root, (SQL_DIR / f"{name}.sql").read_text())


def test_people_with_many_moments_are_split(spark, odd):
    ev, cfg = events(spark, odd), config(spark, odd)
    whole = journeys.last_campaign_attribution(ev, cfg, None).collect()
    assert whole and normalize(whole) == normalize(journeys.last_campaign_attribution(ev, cfg, 10, 5).collect())


def shortest(moments: list[tuple], stages: int) -> list[int | None]:
    """The shortest chain to each stage, by trying every start."""
    found = []
    for last in range(stages):
        took = []
        for at, *_ in (m for m in moments if m[1]):
            now = at
            for k in range(1, last + 1):
                now = min((t for t, *met in moments if t > now and met[k]), default=None)
                if now is None:
                    break
            if now is not None:
                took.append(now - at)
        found.append(min(took, default=None))
    return found


@pytest.mark.parametrize("hot_key_rows", [None, 20])
def test_shortest_chains_equal_every_start_tried(spark, hot_key_rows):
    rng = random.Random(5)
    sizes = {"": 1, "a": 3, "b": 8, "c": 15, "hot": 300}
    rows = {
        who: [(t, *(rng.random() < share for share in (0.2, 0.1, 0.1))) for t in rng.sample(range(5000), n)]
        for who, n in sizes.items()
    }
    flat = [(who, *moment) for who, moments in rows.items() for moment in moments]
    df = spark.createDataFrame(flat, "who string, event_timestamp long, x boolean, y boolean, z boolean")
    found = journeys.shortest_chains(df, ["who"], ["x", "y", "z"], hot_key_rows, 10).collect()
    assert {r.who: list(r)[1:] for r in found} == {who: shortest(moments, 3) for who, moments in rows.items()}
