-- Events, page views, devices, sessions, logged-in users and KPI counts per UTC day.
WITH r AS (SELECT *, list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value AS t, list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS sid, (DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER)) AS day FROM web_events)
SELECT
    day,
    count(*) AS events,
    count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
    count(DISTINCT user_pseudo_id) AS devices,
    count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND sid IS NOT NULL THEN user_pseudo_id || '|' || CAST(sid AS VARCHAR) END) AS sessions,
    count(DISTINCT CASE WHEN user_id IS NOT NULL AND user_id <> '' THEN user_id END) AS logged_in_users,
    count(*) FILTER (WHERE coalesce(((SELECT event_name_like FROM kpi_rules WHERE rule_name = 'calculator') IS NULL OR event_name LIKE (SELECT event_name_like FROM kpi_rules WHERE rule_name = 'calculator') ESCAPE '\') AND ((SELECT page_title_like FROM kpi_rules WHERE rule_name = 'calculator') IS NULL OR t LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_name = 'calculator') ESCAPE '\') AND (NOT (SELECT page_view_only FROM kpi_rules WHERE rule_name = 'calculator') OR event_name = 'page_view'), false)) AS calculator,
    count(*) FILTER (WHERE coalesce(((SELECT event_name_like FROM kpi_rules WHERE rule_name = 'purchase') IS NULL OR event_name LIKE (SELECT event_name_like FROM kpi_rules WHERE rule_name = 'purchase') ESCAPE '\') AND ((SELECT page_title_like FROM kpi_rules WHERE rule_name = 'purchase') IS NULL OR t LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_name = 'purchase') ESCAPE '\') AND (NOT (SELECT page_view_only FROM kpi_rules WHERE rule_name = 'purchase') OR event_name = 'page_view'), false)) AS purchase,
    count(*) FILTER (WHERE coalesce(((SELECT event_name_like FROM kpi_rules WHERE rule_name = 'detail_click') IS NULL OR event_name LIKE (SELECT event_name_like FROM kpi_rules WHERE rule_name = 'detail_click') ESCAPE '\') AND ((SELECT page_title_like FROM kpi_rules WHERE rule_name = 'detail_click') IS NULL OR t LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_name = 'detail_click') ESCAPE '\') AND (NOT (SELECT page_view_only FROM kpi_rules WHERE rule_name = 'detail_click') OR event_name = 'page_view'), false)) AS detail_click,
    count(*) FILTER (WHERE coalesce(((SELECT event_name_like FROM kpi_rules WHERE rule_name = 'detail_view') IS NULL OR event_name LIKE (SELECT event_name_like FROM kpi_rules WHERE rule_name = 'detail_view') ESCAPE '\') AND ((SELECT page_title_like FROM kpi_rules WHERE rule_name = 'detail_view') IS NULL OR t LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_name = 'detail_view') ESCAPE '\') AND (NOT (SELECT page_view_only FROM kpi_rules WHERE rule_name = 'detail_view') OR event_name = 'page_view'), false)) AS detail_view,
    count(*) FILTER (WHERE coalesce(((SELECT event_name_like FROM kpi_rules WHERE rule_name = 'counsel') IS NULL OR event_name LIKE (SELECT event_name_like FROM kpi_rules WHERE rule_name = 'counsel') ESCAPE '\') AND ((SELECT page_title_like FROM kpi_rules WHERE rule_name = 'counsel') IS NULL OR t LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_name = 'counsel') ESCAPE '\') AND (NOT (SELECT page_view_only FROM kpi_rules WHERE rule_name = 'counsel') OR event_name = 'page_view'), false)) AS counsel
FROM r GROUP BY day
