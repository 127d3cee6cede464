-- Time from each user key's first premium calculation to its first sign-up after it.
WITH r AS (
    SELECT user_pseudo_id || coalesce(user_id, '') AS user_key, event_timestamp AS ts, list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS sid,
           coalesce(((SELECT event_name_like FROM kpi_rules WHERE rule_name = 'calculator') IS NULL OR event_name LIKE (SELECT event_name_like FROM kpi_rules WHERE rule_name = 'calculator') ESCAPE '\') AND ((SELECT page_title_like FROM kpi_rules WHERE rule_name = 'calculator') IS NULL OR list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_name = 'calculator') ESCAPE '\') AND (NOT (SELECT page_view_only FROM kpi_rules WHERE rule_name = 'calculator') OR event_name = 'page_view'), false) AS calc,
           coalesce(((SELECT event_name_like FROM kpi_rules WHERE rule_name = 'purchase') IS NULL OR event_name LIKE (SELECT event_name_like FROM kpi_rules WHERE rule_name = 'purchase') ESCAPE '\') AND ((SELECT page_title_like FROM kpi_rules WHERE rule_name = 'purchase') IS NULL OR list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_name = 'purchase') ESCAPE '\') AND (NOT (SELECT page_view_only FROM kpi_rules WHERE rule_name = 'purchase') OR event_name = 'page_view'), false) AS signup
    FROM web_events WHERE user_pseudo_id IS NOT NULL
),
c AS (SELECT user_key, min(ts) AS first_calc FROM r WHERE calc GROUP BY 1),
s AS (SELECT c.user_key, c.first_calc, min(r.ts) AS first_signup FROM c JOIN r ON r.user_key = c.user_key
      WHERE r.signup AND r.ts >= c.first_calc GROUP BY 1, 2)
SELECT s.user_key, s.first_calc, s.first_signup, (s.first_signup - s.first_calc) / 1e6 AS seconds,
       count(DISTINCT r.sid) AS sessions_between
FROM s JOIN r ON r.user_key = s.user_key AND r.ts BETWEEN s.first_calc AND s.first_signup
GROUP BY 1, 2, 3
