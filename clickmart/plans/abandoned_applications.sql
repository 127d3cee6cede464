-- Applications that a person began and never signed up for on any device.
WITH RECURSIVE base AS (
    SELECT *,
        CASE WHEN user_pseudo_id <> '' THEN 'd:' || user_pseudo_id END AS d,
        CASE WHEN user_id <> '' THEN 'u:' || user_id END AS u,
        CASE WHEN list_filter(user_properties, lambda x: x.key = 'up_mid')[1].value.string_value <> ''
             THEN 'm:' || list_filter(user_properties, lambda x: x.key = 'up_mid')[1].value.string_value END AS m,
        list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value AS t,
        list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS sid
    FROM web_events
),
r AS (SELECT DISTINCT d, u, m FROM base),
nodes AS (SELECT unnest([d, u, m]) AS node FROM r),
adj AS (
    SELECT DISTINCT a, b FROM (
        SELECT unnest([d, u, d, m, u, m]) AS a, unnest([u, d, m, d, m, u]) AS b FROM r
    ) WHERE a IS NOT NULL AND b IS NOT NULL
),
reach(node, other) AS (
    SELECT DISTINCT node, node FROM nodes WHERE node IS NOT NULL
    UNION
    SELECT reach.node, adj.b FROM reach JOIN adj ON reach.other = adj.a
),
people AS (SELECT node, min(other) AS person_id FROM reach GROUP BY node),
rules AS (SELECT * FROM kpi_rules WHERE rule_kind = 'kpi'),
e AS (SELECT base.*, person_id FROM base JOIN people ON node = coalesce(d, u, m)),
k AS (
    SELECT e.*, regexp_replace(string_split(t, '>')[2], '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS insurance_name,
        coalesce((SELECT (event_name_like IS NULL OR e.event_name LIKE event_name_like ESCAPE '\')
              AND (page_title_like IS NULL OR e.t LIKE page_title_like ESCAPE '\')
              AND (NOT page_view_only OR e.event_name = 'page_view') FROM rules WHERE rule_name = 'purchase'), false) AS signup,
        coalesce(t LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_kind = 'funnel') ESCAPE '\', false) AS applies,
        CAST(coalesce(regexp_extract_all(string_split(t, '>')[4], '^([0-9]+)\.', 1)[1], '0') AS HUGEINT) AS step,
        CAST(coalesce(regexp_extract_all(string_split(t, '>')[4], '^[0-9]+\.([0-9]+)', 1)[1], '0') AS HUGEINT) AS detail
    FROM e
),
furthest AS (
    SELECT person_id, insurance_name, step, detail FROM k WHERE applies
    QUALIFY row_number() OVER (PARTITION BY person_id, insurance_name ORDER BY step DESC, detail DESC) = 1
),
logins AS (SELECT person_id, min(node)[3:] AS user_id FROM people WHERE node LIKE 'u:%' GROUP BY person_id)
SELECT
    k.person_id,
    k.insurance_name,
    any_value(logins.user_id) AS user_id,
    CAST(any_value(furthest.step) AS VARCHAR) AS furthest_step,
    CAST(any_value(furthest.detail) AS VARCHAR) AS furthest_step_detail,
    count(DISTINCT user_pseudo_id || coalesce(CAST(sid AS VARCHAR), '')) AS sessions,
    min(event_timestamp) AS first_application,
    max(event_timestamp) AS last_application
FROM k JOIN furthest USING (person_id, insurance_name) LEFT JOIN logins USING (person_id)
WHERE applies AND k.insurance_name IS NOT NULL
  AND (k.person_id, k.insurance_name) NOT IN (SELECT (person_id, insurance_name) FROM k WHERE signup AND insurance_name IS NOT NULL)
GROUP BY k.person_id, k.insurance_name
