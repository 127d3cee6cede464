-- Connected components of devices, login ids and customer numbers seen on one row,
-- by transitive closure; cluster id is the smallest node of the component.
WITH RECURSIVE r AS (
    SELECT DISTINCT
        CASE WHEN user_pseudo_id <> '' THEN 'd:' || user_pseudo_id END AS d,
        CASE WHEN user_id <> '' THEN 'u:' || user_id END AS u,
        CASE WHEN list_filter(user_properties, lambda x: x.key = 'up_mid')[1].value.string_value <> ''
             THEN 'm:' || list_filter(user_properties, lambda x: x.key = 'up_mid')[1].value.string_value END AS m
    FROM web_events
),
nodes AS (
    SELECT d AS node FROM r WHERE d IS NOT NULL
    UNION SELECT u FROM r WHERE u IS NOT NULL
    UNION SELECT m FROM r WHERE m IS NOT NULL
),
e AS (
    SELECT d AS a, u AS b FROM r WHERE d IS NOT NULL AND u IS NOT NULL
    UNION SELECT d, m FROM r WHERE d IS NOT NULL AND m IS NOT NULL
    UNION SELECT u, m FROM r WHERE u IS NOT NULL AND m IS NOT NULL
),
adj AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT reach.node, adj.b FROM reach JOIN adj ON reach.other = adj.a
),
comp AS (SELECT node, min(other) AS cluster_id FROM reach GROUP BY node)
SELECT node, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
