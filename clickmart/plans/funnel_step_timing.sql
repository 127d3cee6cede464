-- Mean and longest seconds from entering a product's application to each step.
WITH f AS (
    SELECT user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key, user_pseudo_id || coalesce(user_id, '') AS user_key, event_timestamp,
           regexp_replace(string_split(list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value, '>')[2], '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS insurance_name,
           coalesce(regexp_extract_all(string_split(list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value, '>')[4], '^([0-9]+)\.', 1)[1], '0') AS funnel_step,
           coalesce(regexp_extract_all(string_split(list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value, '>')[4], '^[0-9]+\.([0-9]+)', 1)[1], '0') AS funnel_step_detail
    FROM web_events
    WHERE list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_kind = 'funnel') ESCAPE '\'
),
fr AS (SELECT * FROM f WHERE session_key IS NOT NULL AND insurance_name IS NOT NULL),
reach AS (
    SELECT session_key, insurance_name, funnel_step, funnel_step_detail, min(event_timestamp) AS t
    FROM fr GROUP BY ALL
),
entry AS (SELECT session_key, insurance_name, min(event_timestamp) AS t0 FROM fr GROUP BY ALL)
SELECT r.insurance_name, r.funnel_step, r.funnel_step_detail, count(*) AS sessions,
       avg((r.t - e.t0) / 1e6) AS avg_seconds_from_entry, max((r.t - e.t0) / 1e6) AS max_seconds_from_entry
FROM reach r JOIN entry e ON r.session_key = e.session_key AND r.insurance_name = e.insurance_name
GROUP BY ALL
