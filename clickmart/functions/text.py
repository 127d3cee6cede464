"""Parsing of URLs, page titles, event names and application steps.

Regular expressions follow Java semantics, so a few choices are deliberate:
``regexp_extract`` returns '' on no match, so ``first_match`` takes element 0
of ``regexp_extract_all`` to get NULL instead; ``trim`` only removes U+0020,
so ``unicode_trim`` strips every Unicode white-space character; and ``\\z``
anchors at the very end, where ``$`` would also match before a final newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def unicode_trim(c: Column) -> Column:
    """Trim leading and trailing Unicode white space (tab, NBSP, U+3000, ...)."""
    return F.regexp_replace(c, _UNICODE_EDGE_SPACE, "")


def first_match(c: Column, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match of ``pattern``; NULL when none."""
    return F.get(F.regexp_extract_all(c, F.lit(pattern), group), 0)


# ---------------------------------------------------------------- URLs


def strip_url_query(url: Column) -> Column:
    """Longest prefix without '?' or '#', scheme and host kept; NULL if empty."""
    return F.regexp_substr(url, F.lit(r"^[^?#]+"))


def clean_url_path(stripped: Column) -> Column:
    """A stripped URL from the '/' after its http(s) host on; '/' for anything that is no path then."""
    path = F.regexp_replace(stripped, "^https?://[^/]+/", "/")
    return F.when(path.startswith("/"), path).otherwise("/")


def url_segments(clean_path: Column) -> Column:
    """Non-empty '/'-separated segments of a clean path; '/' gives []."""
    return F.regexp_extract_all(clean_path, F.lit(r"[^/]+"), 0)


def url_levels(clean_path: Column) -> list[Column]:
    """Four URL levels: '/a', '/a/b', '/a/b/c', then the whole path from 4 segments."""
    segs = url_segments(clean_path)
    n = F.size(segs)
    levels = [
        F.when(n >= k, F.concat(F.lit("/"), F.array_join(F.slice(segs, 1, k), "/")))
        for k in (1, 2, 3)
    ]
    levels.append(F.when(n >= 4, clean_path))
    return levels


# ---------------------------------------------------------------- titles


def title_parts(title: Column) -> Column:
    """Title split at every '>' (empty parts kept), untrimmed."""
    return F.split(title, ">")


def title_levels(title: Column) -> list[Column]:
    """Four title levels over trimmed '>' parts; level 4 is all parts from 4 on."""
    parts = F.transform(title_parts(title), unicode_trim)
    n = F.size(parts)
    levels = [F.when(n >= k, F.array_join(F.slice(parts, 1, k), ">")) for k in (1, 2, 3)]
    levels.append(F.when(n >= 4, F.array_join(parts, ">")))
    return levels


def event_category(event_name: Column) -> Column:
    """Text before the first '/', untrimmed; the whole name without '/'."""
    return F.substring_index(event_name, "/", 1)


# ---------------------------------------------------------------- funnel steps


def funnel_insurance_name(title: Column) -> Column:
    """Second '>' part of the title, trimmed; NULL when absent."""
    return unicode_trim(F.get(title_parts(title), 1))


def _step_segment(title: Column) -> Column:
    # Fourth '>' part, deliberately untrimmed: ' 1.1x' is not a step.
    return F.get(title_parts(title), 3)


def funnel_step(title: Column) -> Column:
    """Digits of a leading '<digits>.' in the fourth part, else '0'."""
    return F.coalesce(first_match(_step_segment(title), r"^([0-9]+)\."), F.lit("0"))


def funnel_step_detail(title: Column) -> Column:
    """Digits after the dot of a leading '<digits>.<digits>', else '0'."""
    return F.coalesce(first_match(_step_segment(title), r"^[0-9]+\.([0-9]+)"), F.lit("0"))


def funnel_step_name(title: Column, one_line: bool = False) -> Column:
    """Trimmed rest after '<digits>.<digits>' ('' if nothing), NULL if no match.

    With ``one_line`` a rest that holds a line feed is a broken title and gives NULL too.
    """
    rest = r"[^\n]*" if one_line else r"(?s:.*)"
    return unicode_trim(first_match(_step_segment(title), rf"^[0-9]+\.[0-9]+({rest})\z"))
