"""Column builders shared by the operators and marts."""

from clickmart.functions.attributes import (
    bag_int,
    bag_string,
    event_param_int,
    event_param_string,
    has_key,
    user_property,
)
from clickmart.functions.keys import (
    event_key,
    funnel_key,
    page_key,
    session_id,
    session_id_text,
    session_key,
    user_key,
)
from clickmart.functions.rules import is_page_view, login_flag, rule_condition
from clickmart.functions.text import (
    clean_url_path,
    event_category,
    first_match,
    funnel_insurance_name,
    funnel_step,
    funnel_step_detail,
    funnel_step_name,
    strip_url_query,
    title_levels,
    title_parts,
    unicode_trim,
    url_levels,
    url_segments,
)

__all__ = [
    "bag_int",
    "bag_string",
    "clean_url_path",
    "event_category",
    "event_key",
    "event_param_int",
    "event_param_string",
    "first_match",
    "funnel_insurance_name",
    "funnel_key",
    "funnel_step",
    "funnel_step_detail",
    "funnel_step_name",
    "has_key",
    "is_page_view",
    "login_flag",
    "page_key",
    "rule_condition",
    "session_id",
    "session_id_text",
    "session_key",
    "strip_url_query",
    "title_levels",
    "title_parts",
    "unicode_trim",
    "url_levels",
    "url_segments",
    "user_key",
    "user_property",
]
