"""Row conditions: KPI rules, page views and the login flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmart.config import KpiRule
from clickmart.functions.attributes import event_param_string

PAGE_VIEW = "page_view"


def is_page_view(event_name: Column | None = None) -> Column:
    name = F.col("event_name") if event_name is None else event_name
    return name == F.lit(PAGE_VIEW)


def rule_condition(rule: KpiRule, event_name: Column, page_title: Column) -> Column:
    """TRUE when a row meets ``rule``; NULL values fail a pattern.

    LIKE is case-sensitive and anchored, ``%`` matches any run and ``_`` one
    character.
    """
    cond = F.lit(True)
    if rule.event_name_like is not None:
        cond = cond & event_name.like(rule.event_name_like)
    if rule.page_title_like is not None:
        cond = cond & page_title.like(rule.page_title_like)
    if rule.page_view_only:
        cond = cond & is_page_view(event_name)
    return F.coalesce(cond, F.lit(False))


def event_meets(rule: KpiRule) -> Column:
    """``rule_condition`` on an event's own name and page title."""
    return rule_condition(rule, F.col("event_name"), event_param_string("page_title"))


def login_flag(user_id: Column | None = None) -> Column:
    """'Y' when the login id is neither NULL nor empty (white space counts)."""
    uid = F.col("user_id") if user_id is None else user_id
    return F.when(uid.isNotNull() & (uid != F.lit("")), F.lit("Y")).otherwise(F.lit("N"))
