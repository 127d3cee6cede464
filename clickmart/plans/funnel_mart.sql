-- Funnel mart: every event whose first page_title parameter matches the funnel
-- pattern of kpi_rules, labelled with product and application step.
WITH base AS (
    SELECT
        e.*,
        list_filter(e.event_params, lambda x: x.key = 'page_title')[1].value.string_value AS t,
        coalesce(CAST(list_filter(e.event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS s
    FROM web_events e
),
app AS (
    SELECT b.*, string_split(b.t, '>') AS parts
    FROM base b
    WHERE b.t LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_kind = 'funnel') ESCAPE '\'
)
SELECT
    CAST(event_timestamp AS VARCHAR) || user_pseudo_id || s AS funnel_key,
    user_pseudo_id || coalesce(user_id, '') AS user_key,
    user_pseudo_id || s AS session_key,
    t || user_pseudo_id || s || CAST(event_timestamp AS VARCHAR) AS page_key,
    event_timestamp,
    regexp_replace(parts[2], '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS insurance_name,
    coalesce(regexp_extract_all(parts[4], '^([0-9]+)\.', 1)[1], '0') AS funnel_step,
    coalesce(regexp_extract_all(parts[4], '^[0-9]+\.([0-9]+)', 1)[1], '0') AS funnel_step_detail,
    regexp_replace(
        regexp_extract_all(parts[4], '^[0-9]+\.[0-9]+(.*)$', 1)[1],
        '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'
    ) AS funnel_step_name,
    event_name,
    t AS page_title,
    CAST(today() AS DATE) AS "current_date"
FROM app
