-- Product, step, detail and step name of every distinct application-page title.
WITH u AS (SELECT DISTINCT list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value AS page_title FROM web_events),
a AS (
    SELECT page_title, string_split(page_title, '>') AS parts FROM u
    WHERE page_title LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_kind = 'funnel') ESCAPE '\'
)
SELECT
    page_title,
    regexp_replace(parts[2], '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS insurance_name,
    coalesce(regexp_extract_all(parts[4], '^([0-9]+)\.', 1)[1], '0') AS funnel_step,
    coalesce(regexp_extract_all(parts[4], '^[0-9]+\.([0-9]+)', 1)[1], '0') AS funnel_step_detail,
    regexp_replace(regexp_extract_all(parts[4], '(?s)^[0-9]+\.[0-9]+(.*)$', 1)[1], '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS funnel_step_name
FROM a
