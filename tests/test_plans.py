"""Physical plans: no Python in the marts, pushdown and pruning reach the scan."""

from __future__ import annotations

import pytest

from clickmart.plans import marts
from clickmart.plans.tables import config, events
from clickmart.sources.events import read_events, table_path

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    # The raw reader, without spreading, shows the scan exactly as Parquet sees it.
    return read_events(spark, table_path(sf001, "web_events")), config(spark, sf001)


@pytest.mark.parametrize("name", sorted(marts.MARTS))
def test_marts_run_without_python(inputs, name):
    ev, cfg = inputs
    plan = _plan(marts.MARTS[name](ev, cfg))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_funnel_mart_has_no_shuffle(inputs):
    ev, cfg = inputs
    assert "Exchange" not in _plan(marts.funnel_mart(ev, cfg))


def test_page_view_filter_reaches_the_scan(inputs):
    ev, cfg = inputs
    plan = _plan(marts.page_mart(ev, cfg))
    assert "EqualTo(event_name,page_view)" in plan


def test_excluded_events_reach_the_scan(inputs):
    ev, cfg = inputs
    plan = _plan(marts.event_mart(ev, cfg))
    assert "Not(In(event_name" in plan


def test_funnel_scan_reads_only_what_it_needs(inputs):
    ev, cfg = inputs
    plan = _plan(marts.funnel_mart(ev, cfg))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for unused in ("traffic_source", "device", "user_properties", "platform", "is_active_user"):
        assert unused not in read_schema, read_schema


def test_page_mart_shuffles_rows_once(inputs):
    ev, cfg = inputs
    plan = _plan(marts.page_mart(ev, cfg))
    # No key is hot here, so the ordered window is all there is: one scan, one exchange of rows.
    lines = plan.split("\n")
    row_exchanges = [
        line
        for line, child in zip(lines, lines[1:])
        if "Exchange hashpartitioning(session_key" in line and "Aggregate" not in child
    ]
    assert len(row_exchanges) == 1, plan
    assert plan.count("FileScan parquet") == 1


def test_spread_keeps_pushdown(spark, sf001):
    plan = _plan(events(spark, sf001).where("event_name = 'page_view'").select("event_timestamp"))
    assert "EqualTo(event_name,page_view)" in plan
