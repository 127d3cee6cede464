-- People per product who reach each stage within a week of the first, by joining every step with those before it.
WITH RECURSIVE base AS (
    SELECT *,
        CASE WHEN user_pseudo_id <> '' THEN 'd:' || user_pseudo_id END AS d,
        CASE WHEN user_id <> '' THEN 'u:' || user_id END AS u,
        CASE WHEN list_filter(user_properties, lambda x: x.key = 'up_mid')[1].value.string_value <> ''
             THEN 'm:' || list_filter(user_properties, lambda x: x.key = 'up_mid')[1].value.string_value END AS m,
        list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value AS title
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
e AS (SELECT base.*, person_id, event_timestamp AS t FROM base JOIN people ON node = coalesce(d, u, m)),
steps AS (
    SELECT DISTINCT person_id, regexp_replace(string_split(title, '>')[2], '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS product, rule_name, t
    FROM e JOIN kpi_rules ON rule_name IN ('detail_view', 'application', 'purchase')
        AND (event_name_like IS NULL OR event_name LIKE event_name_like ESCAPE '\')
        AND (page_title_like IS NULL OR title LIKE page_title_like ESCAPE '\')
        AND (NOT page_view_only OR event_name = 'page_view')
    WHERE product <> ''
),
one AS (SELECT * FROM steps WHERE rule_name = 'detail_view'),
two AS (
    SELECT s.person_id, s.product, s.t, max(one.t) AS began FROM steps s JOIN one USING (person_id, product)
    WHERE s.rule_name = 'application' AND one.t < s.t GROUP BY ALL
),
three AS (
    SELECT s.person_id, s.product, s.t, max(began) AS began FROM steps s JOIN two USING (person_id, product)
    WHERE s.rule_name = 'purchase' AND two.t < s.t GROUP BY ALL
),
reached AS (
    SELECT stage, person_id, product, min(took) AS took FROM (
        SELECT 1 AS stage, person_id, product, 0 AS took FROM one
        UNION ALL SELECT 2, person_id, product, t - began FROM two
        UNION ALL SELECT 3, person_id, product, t - began FROM three
    ) WHERE took <= 7 * 86400 * 1e6 GROUP BY ALL
),
grid AS (
    SELECT product, stage, ['detail_view', 'application', 'purchase'][stage] AS stage_name
    FROM (SELECT DISTINCT product FROM steps), (SELECT unnest([1, 2, 3]) AS stage)
),
counted AS (
    SELECT product, stage, stage_name, count(person_id) AS persons, avg(took) / 1e6 AS avg_seconds
    FROM grid LEFT JOIN reached USING (product, stage) GROUP BY ALL
)
SELECT product AS insurance_name, stage, stage_name, persons,
       persons / nullif(first(persons) OVER (PARTITION BY product ORDER BY stage), 0) AS share_of_first, avg_seconds
FROM counted
