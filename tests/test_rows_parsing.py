"""Row-level and parsing jobs against their SQL, on clean and odd tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from clickmart.plans import parsing, rows
from tests.oracle import assert_matches_sql

SQL_DIR = Path(rows.__file__).parent

JOBS = {
    "event_param_string": rows.event_param_string_job,
    "event_param_int": rows.event_param_int_job,
    "user_property": rows.user_property_job,
    "event_attribute_columns": rows.event_attribute_columns_job,
    "traffic_source_columns": rows.traffic_source_columns_job,
    "event_keys": rows.event_keys_job,
    "login_flag": rows.login_flag_job,
    "filter_page_views": rows.filter_page_views_job,
    "exclude_auto_events": rows.exclude_auto_events_job,
    "filter_funnel_pages": rows.filter_funnel_pages_job,
    "unnest_session_params": rows.unnest_session_params_job,
    "strip_url_query": parsing.strip_url_query_job,
    "clean_url_path": parsing.clean_url_path_job,
    "url_segments": parsing.url_segments_job,
    "url_hierarchy": parsing.url_hierarchy_job,
    "title_hierarchy": parsing.title_hierarchy_job,
    "event_category": parsing.event_category_job,
    "funnel_step_parse": parsing.funnel_step_parse_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, root, name):
    df = JOBS[name](spark, root)
    assert_matches_sql(df, root, (SQL_DIR / f"{name}.sql").read_text())
