"""Time on pages and traffic per section."""

from __future__ import annotations

from pathlib import Path

import pytest

from clickmart.plans import pages
from clickmart.plans.tables import events
from tests.oracle import assert_matches_sql, normalize

SQL_DIR = Path(pages.__file__).parent
TIMES = "page string, time long, complete boolean"


@pytest.mark.parametrize("name", ["page_time_survival", "content_tree_report"])
def test_matches_sql(spark, root, name):
    assert_matches_sql(getattr(pages, f"{name}_job")(spark, root), root, (SQL_DIR / f"{name}.sql").read_text())


def test_quartiles_of_a_small_table(spark):
    # Still there after 1 s: 5/6; 2 s: 5/6 * 4/5; 4 s: * 2/3 (one was cut off at 3 s, so 3 are left); 5 s: * 1/2.
    seconds = [(1, True), (2, True), (3, False), (4, True), (5, True), (9, False)]
    rows = [("a", t * 1_000_000, whole) for t, whole in seconds] + [(None, 7_000_000, False), ("b", 0, True)]
    found = pages.time_survival(spark.createDataFrame(rows, TIMES)).collect()
    assert {tuple(r) for r in found} == {("a", 6, 4, 2.0, 4.0, 5.0), (None, 1, 0, None, None, None), ("b", 1, 1, 0.0, 0.0, 0.0)}
    assert pages.time_survival(spark.createDataFrame([], TIMES)).count() == 0


def test_pages_with_many_times_are_split(spark, odd):
    times = pages.page_times(events(spark, odd), None).checkpoint()
    assert normalize(times.collect()) == normalize(pages.page_times(events(spark, odd), 20, 10).collect())
    whole = pages.time_survival(times, None).collect()
    assert whole and normalize(whole) == normalize(pages.time_survival(times, 20, 10).collect())
