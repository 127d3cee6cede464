-- Sessions reaching each application step per product and UTC day, with share of that day's product sessions.
WITH fr AS (
    SELECT (DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER)) AS day, user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key,
           regexp_replace(string_split(list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value, '>')[2], '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS insurance_name,
           coalesce(regexp_extract_all(string_split(list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value, '>')[4], '^([0-9]+)\.', 1)[1], '0') AS funnel_step
    FROM web_events
    WHERE list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_kind = 'funnel') ESCAPE '\'
),
f AS (SELECT * FROM fr WHERE session_key IS NOT NULL AND insurance_name IS NOT NULL),
p AS (SELECT day, insurance_name, count(DISTINCT session_key) AS n FROM f GROUP BY 1, 2)
SELECT f.day, f.insurance_name, f.funnel_step, count(DISTINCT f.session_key) AS sessions,
       count(DISTINCT f.session_key) / max(p.n) AS share_of_product
FROM f JOIN p ON f.day = p.day AND f.insurance_name = p.insurance_name
GROUP BY f.day, f.insurance_name, f.funnel_step
