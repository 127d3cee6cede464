-- One row per person, found by transitive closure over the identifiers seen on one row.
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
    SELECT e.*,
        coalesce((SELECT (event_name_like IS NULL OR e.event_name LIKE event_name_like ESCAPE '\')
              AND (page_title_like IS NULL OR e.t LIKE page_title_like ESCAPE '\')
              AND (NOT page_view_only OR e.event_name = 'page_view') FROM rules WHERE rule_name = 'calculator'), false) AS calc_cnt,
        coalesce((SELECT (event_name_like IS NULL OR e.event_name LIKE event_name_like ESCAPE '\')
              AND (page_title_like IS NULL OR e.t LIKE page_title_like ESCAPE '\')
              AND (NOT page_view_only OR e.event_name = 'page_view') FROM rules WHERE rule_name = 'purchase'), false) AS purchase_cnt,
        coalesce((SELECT (event_name_like IS NULL OR e.event_name LIKE event_name_like ESCAPE '\')
              AND (page_title_like IS NULL OR e.t LIKE page_title_like ESCAPE '\')
              AND (NOT page_view_only OR e.event_name = 'page_view') FROM rules WHERE rule_name = 'detail_click'), false) AS detail_btn_click_cnt,
        coalesce((SELECT (event_name_like IS NULL OR e.event_name LIKE event_name_like ESCAPE '\')
              AND (page_title_like IS NULL OR e.t LIKE page_title_like ESCAPE '\')
              AND (NOT page_view_only OR e.event_name = 'page_view') FROM rules WHERE rule_name = 'detail_view'), false) AS detail_view_cnt,
        coalesce((SELECT (event_name_like IS NULL OR e.event_name LIKE event_name_like ESCAPE '\')
              AND (page_title_like IS NULL OR e.t LIKE page_title_like ESCAPE '\')
              AND (NOT page_view_only OR e.event_name = 'page_view') FROM rules WHERE rule_name = 'counsel'), false) AS counsel_cnt
    FROM e
),
s AS (
    SELECT person_id, count(*) AS n, sum(max_ts - min_ts) / 1e6 AS seconds
    FROM (
        SELECT person_id, user_pseudo_id, sid, min(event_timestamp) AS min_ts, max(event_timestamp) AS max_ts
        FROM e WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL GROUP BY ALL
    ) GROUP BY person_id
),
touch AS (
    SELECT person_id, traffic_source.source AS source, traffic_source.medium AS medium, traffic_source.name AS campaign
    FROM e
    QUALIFY row_number() OVER (
        PARTITION BY person_id ORDER BY event_timestamp, source NULLS FIRST, medium NULLS FIRST, campaign NULLS FIRST
    ) = 1
),
ids AS (
    SELECT person_id, count(*) FILTER (WHERE node LIKE 'd:%') AS devices, count(*) FILTER (WHERE node LIKE 'u:%') AS login_ids,
           count(*) FILTER (WHERE node LIKE 'm:%') AS customer_numbers
    FROM people GROUP BY person_id
)
SELECT
    k.person_id,
    any_value(devices) AS devices,
    any_value(login_ids) AS login_ids,
    any_value(customer_numbers) AS customer_numbers,
    any_value(touch.source) AS traffic_source,
    any_value(touch.medium) AS traffic_medium,
    any_value(touch.campaign) AS traffic_campaign,
    make_timestamp(min(event_timestamp)) AS person_first_touch_timestamp,
    count(*) AS person_event_cnt,
    count(*) FILTER (WHERE event_name = 'page_view') AS person_pageview_cnt,
    coalesce(any_value(s.n), 0) AS person_session_cnt,
    coalesce(any_value(s.seconds), 0) AS person_total_session_time,
    count(*) FILTER (WHERE calc_cnt) AS person_calc_cnt,
    count(*) FILTER (WHERE purchase_cnt) AS person_purchase_cnt,
    count(*) FILTER (WHERE detail_btn_click_cnt) AS person_detail_btn_click_cnt,
    count(*) FILTER (WHERE detail_view_cnt) AS person_detail_view_cnt,
    count(*) FILTER (WHERE counsel_cnt) AS person_counsel_cnt,
    CAST(today() AS DATE) AS "current_date"
FROM k JOIN ids USING (person_id) JOIN touch USING (person_id) LEFT JOIN s USING (person_id)
GROUP BY k.person_id
