-- Detail views, calculator uses, application events, sign-ups and sessions per product.
WITH r AS (
    SELECT *, list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value AS t, user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key FROM web_events
),
p AS (
    SELECT *, regexp_replace(string_split(t, '>')[2], '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS product FROM r
)
SELECT product,
    count(*) FILTER (WHERE coalesce(((SELECT event_name_like FROM kpi_rules WHERE rule_name = 'detail_view') IS NULL OR event_name LIKE (SELECT event_name_like FROM kpi_rules WHERE rule_name = 'detail_view') ESCAPE '\') AND ((SELECT page_title_like FROM kpi_rules WHERE rule_name = 'detail_view') IS NULL OR t LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_name = 'detail_view') ESCAPE '\') AND (NOT (SELECT page_view_only FROM kpi_rules WHERE rule_name = 'detail_view') OR event_name = 'page_view'), false)) AS detail_views,
    count(*) FILTER (WHERE coalesce(((SELECT event_name_like FROM kpi_rules WHERE rule_name = 'calculator') IS NULL OR event_name LIKE (SELECT event_name_like FROM kpi_rules WHERE rule_name = 'calculator') ESCAPE '\') AND ((SELECT page_title_like FROM kpi_rules WHERE rule_name = 'calculator') IS NULL OR t LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_name = 'calculator') ESCAPE '\') AND (NOT (SELECT page_view_only FROM kpi_rules WHERE rule_name = 'calculator') OR event_name = 'page_view'), false)) AS calculator_events,
    count(*) FILTER (WHERE coalesce(t LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_kind = 'funnel') ESCAPE '\', false)) AS application_events,
    count(*) FILTER (WHERE coalesce(((SELECT event_name_like FROM kpi_rules WHERE rule_name = 'purchase') IS NULL OR event_name LIKE (SELECT event_name_like FROM kpi_rules WHERE rule_name = 'purchase') ESCAPE '\') AND ((SELECT page_title_like FROM kpi_rules WHERE rule_name = 'purchase') IS NULL OR t LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_name = 'purchase') ESCAPE '\') AND (NOT (SELECT page_view_only FROM kpi_rules WHERE rule_name = 'purchase') OR event_name = 'page_view'), false)) AS signups,
    count(DISTINCT session_key) AS sessions
FROM p WHERE product IS NOT NULL AND product <> '' GROUP BY product
