-- Application sessions by highest step reached, and those that signed up.
WITH f AS (
    SELECT user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key, user_pseudo_id || coalesce(user_id, '') AS user_key, event_timestamp,
           regexp_replace(string_split(list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value, '>')[2], '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS insurance_name,
           coalesce(regexp_extract_all(string_split(list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value, '>')[4], '^([0-9]+)\.', 1)[1], '0') AS funnel_step,
           coalesce(regexp_extract_all(string_split(list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value, '>')[4], '^[0-9]+\.([0-9]+)', 1)[1], '0') AS funnel_step_detail
    FROM web_events
    WHERE list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_kind = 'funnel') ESCAPE '\'
),
fr AS (SELECT * FROM f WHERE session_key IS NOT NULL AND insurance_name IS NOT NULL),
s AS (
    SELECT session_key, insurance_name, arg_max(funnel_step, (CAST(funnel_step AS BIGINT), funnel_step)) AS last_step
    FROM fr GROUP BY 1, 2
),
done AS (
    SELECT DISTINCT user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key,
           regexp_replace(string_split(list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value, '>')[2], '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS insurance_name
    FROM web_events WHERE coalesce(((SELECT event_name_like FROM kpi_rules WHERE rule_name = 'purchase') IS NULL OR event_name LIKE (SELECT event_name_like FROM kpi_rules WHERE rule_name = 'purchase') ESCAPE '\') AND ((SELECT page_title_like FROM kpi_rules WHERE rule_name = 'purchase') IS NULL OR list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_name = 'purchase') ESCAPE '\') AND (NOT (SELECT page_view_only FROM kpi_rules WHERE rule_name = 'purchase') OR event_name = 'page_view'), false)
)
SELECT s.insurance_name, s.last_step, count(*) AS sessions, count(d.session_key) AS completed_sessions
FROM s LEFT JOIN done d ON s.session_key = d.session_key AND s.insurance_name = d.insurance_name
GROUP BY s.insurance_name, s.last_step
