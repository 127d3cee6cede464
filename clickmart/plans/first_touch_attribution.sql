-- Devices, user keys and purchases per first-touch (source, medium, campaign).
WITH r AS (
    SELECT traffic_source.source AS source, traffic_source.medium AS medium, traffic_source.name AS campaign,
           user_pseudo_id, user_pseudo_id || coalesce(user_id, '') AS user_key,
           coalesce(((SELECT event_name_like FROM kpi_rules WHERE rule_name = 'purchase') IS NULL OR event_name LIKE (SELECT event_name_like FROM kpi_rules WHERE rule_name = 'purchase') ESCAPE '\') AND ((SELECT page_title_like FROM kpi_rules WHERE rule_name = 'purchase') IS NULL OR list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_name = 'purchase') ESCAPE '\') AND (NOT (SELECT page_view_only FROM kpi_rules WHERE rule_name = 'purchase') OR event_name = 'page_view'), false) AS purchase
    FROM web_events WHERE user_pseudo_id IS NOT NULL
)
SELECT source, medium, campaign,
       count(DISTINCT user_pseudo_id) AS devices,
       count(DISTINCT user_key) AS user_keys,
       count(*) FILTER (WHERE purchase) AS purchases,
       count(DISTINCT user_pseudo_id) FILTER (WHERE purchase) AS purchasing_devices
FROM r GROUP BY source, medium, campaign
