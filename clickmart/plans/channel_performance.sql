-- Sessions, purchases and conversion per last-click (source, medium).
WITH r AS (
    SELECT session_traffic_source_last_click.manual_campaign.source AS source,
           session_traffic_source_last_click.manual_campaign.medium AS medium,
           user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key,
           coalesce(((SELECT event_name_like FROM kpi_rules WHERE rule_name = 'purchase') IS NULL OR event_name LIKE (SELECT event_name_like FROM kpi_rules WHERE rule_name = 'purchase') ESCAPE '\') AND ((SELECT page_title_like FROM kpi_rules WHERE rule_name = 'purchase') IS NULL OR list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_name = 'purchase') ESCAPE '\') AND (NOT (SELECT page_view_only FROM kpi_rules WHERE rule_name = 'purchase') OR event_name = 'page_view'), false) AS purchase
    FROM web_events WHERE user_pseudo_id IS NOT NULL
)
SELECT source, medium,
       count(DISTINCT session_key) AS sessions,
       count(*) FILTER (WHERE purchase) AS purchases,
       count(DISTINCT session_key) FILTER (WHERE purchase) AS converting_sessions,
       count(DISTINCT session_key) FILTER (WHERE purchase) / count(DISTINCT session_key) AS conversion_rate
FROM r GROUP BY source, medium
