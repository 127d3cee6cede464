"""Reports against their SQL, on clean and odd tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from clickmart.plans import reports
from tests.oracle import assert_matches_sql

SQL_DIR = Path(reports.__file__).parent

NAMES = [
    "daily_kpi_summary",
    "hourly_traffic_profile",
    "new_vs_returning_daily",
    "top_pages_daily",
    "top_devices_by_events",
    "channel_performance",
    "first_touch_attribution",
    "landing_page_report",
    "exit_page_report",
    "page_dwell_stats",
    "page_transitions",
    "product_interest",
    "funnel_step_conversion",
    "funnel_drop_off",
    "funnel_step_timing",
    "calc_to_purchase_time",
    "user_retention_cohorts",
    "funnel_step_conversion_daily",
    "campaign_funnel_report",
]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, root, name):
    df = getattr(reports, f"{name}_job")(spark, root)
    assert_matches_sql(df, root, (SQL_DIR / f"{name}.sql").read_text())
