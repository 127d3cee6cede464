-- Every sign-up with the person's latest campaign row at or before it.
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
signups AS (
    SELECT DISTINCT person_id, t FROM e JOIN kpi_rules ON rule_name = 'purchase'
        AND (event_name_like IS NULL OR event_name LIKE event_name_like ESCAPE '\')
        AND (page_title_like IS NULL OR title LIKE page_title_like ESCAPE '\')
        AND (NOT page_view_only OR event_name = 'page_view')
),
named AS (SELECT person_id, t, unnest(session_traffic_source_last_click.manual_campaign) FROM e),
campaigns AS (
    SELECT * FROM named WHERE source <> ''
    QUALIFY row_number() OVER (PARTITION BY person_id, t ORDER BY source, medium NULLS LAST, campaign_name NULLS LAST) = 1
)
SELECT s.person_id, s.t AS signup_timestamp, source, medium, campaign_name AS campaign, c.t AS campaign_timestamp
FROM signups s ASOF LEFT JOIN campaigns c ON s.person_id = c.person_id AND s.t >= c.t
