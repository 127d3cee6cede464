-- Sessions and user keys reaching each application step, with share of the product.
WITH f AS (
    SELECT user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key, user_pseudo_id || coalesce(user_id, '') AS user_key, event_timestamp,
           regexp_replace(string_split(list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value, '>')[2], '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS insurance_name,
           coalesce(regexp_extract_all(string_split(list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value, '>')[4], '^([0-9]+)\.', 1)[1], '0') AS funnel_step,
           coalesce(regexp_extract_all(string_split(list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value, '>')[4], '^[0-9]+\.([0-9]+)', 1)[1], '0') AS funnel_step_detail
    FROM web_events
    WHERE list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_kind = 'funnel') ESCAPE '\'
),
fr AS (SELECT * FROM f WHERE session_key IS NOT NULL AND insurance_name IS NOT NULL)
SELECT insurance_name, funnel_step,
       count(DISTINCT session_key) AS sessions,
       count(DISTINCT user_key) AS user_keys,
       count(DISTINCT session_key) / (SELECT count(DISTINCT session_key) FROM fr x WHERE x.insurance_name = fr.insurance_name) AS share_of_product
FROM fr GROUP BY insurance_name, funnel_step
