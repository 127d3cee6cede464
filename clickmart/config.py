"""Mart configuration: KPI rules, the funnel page pattern and excluded events."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Automatically collected event names that the event mart leaves out.
AUTO_EVENT_NAMES = (
    "session_start",
    "first_visit",
    "user_engagement",
    "scroll",
    "click",
    "file_download",
)

# Page-title pattern (SQL LIKE) of an application-in-progress page.
DEFAULT_FUNNEL_PAGE = "%청약진행%"


@dataclass(frozen=True)
class KpiRule:
    """One counted conversion.

    An event meets the rule when every condition that is set holds:
    ``event_name LIKE event_name_like``, ``page_title LIKE page_title_like``
    and, with ``page_view_only``, ``event_name = 'page_view'``.
    """

    name: str
    event_name_like: str | None = None
    page_title_like: str | None = None
    page_view_only: bool = False
    metric_suffix: str | None = None
    kind: str = "kpi"


@dataclass(frozen=True)
class MartConfig:
    """Parameters shared by the marts."""

    kpi_rules: tuple[KpiRule, ...] = ()
    funnel_page: str = DEFAULT_FUNNEL_PAGE
    excluded_events: tuple[str, ...] = AUTO_EVENT_NAMES
    as_of: dt.date | None = None

    @property
    def counted_rules(self) -> tuple[KpiRule, ...]:
        return tuple(r for r in self.kpi_rules if r.kind == "kpi")

    def rule(self, name: str) -> KpiRule:
        for r in self.kpi_rules:
            if r.name == name:
                return r
        raise KeyError(f"no KPI rule named {name!r}")
