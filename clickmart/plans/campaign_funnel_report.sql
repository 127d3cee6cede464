-- Sessions, application sessions and sign-up sessions per last-click (source, medium).
WITH r AS (
    SELECT session_traffic_source_last_click.manual_campaign.source AS source,
           session_traffic_source_last_click.manual_campaign.medium AS medium,
           user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key,
           coalesce(list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_kind = 'funnel') ESCAPE '\', false) AS applied,
           coalesce(((SELECT event_name_like FROM kpi_rules WHERE rule_name = 'purchase') IS NULL OR event_name LIKE (SELECT event_name_like FROM kpi_rules WHERE rule_name = 'purchase') ESCAPE '\') AND ((SELECT page_title_like FROM kpi_rules WHERE rule_name = 'purchase') IS NULL OR list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_name = 'purchase') ESCAPE '\') AND (NOT (SELECT page_view_only FROM kpi_rules WHERE rule_name = 'purchase') OR event_name = 'page_view'), false) AS signed
    FROM web_events WHERE user_pseudo_id IS NOT NULL
),
s AS (SELECT source, medium, session_key, bool_or(applied) AS applied, bool_or(signed) AS signed FROM r GROUP BY ALL)
SELECT source, medium, count(*) AS sessions,
       count(*) FILTER (WHERE applied) AS application_sessions,
       count(*) FILTER (WHERE signed) AS signup_sessions,
       count(*) FILTER (WHERE applied) / count(*) AS application_rate,
       count(*) FILTER (WHERE signed) / count(*) AS signup_rate
FROM s GROUP BY source, medium
