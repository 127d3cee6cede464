-- Rows of each of the six marts over the newest shard, stamped today.
WITH s AS (
    SELECT *, list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value AS t, coalesce(len(list_filter(event_params, lambda x: x.key = 'ga_session_id')) > 0, false) AS counted FROM web_events WHERE event_date = (SELECT max(event_date) FROM web_events)
),
c AS (
    SELECT 'user' AS mart,  count(*) AS rows FROM (
        SELECT DISTINCT  user_pseudo_id || coalesce(user_id, '') AS k, user_pseudo_id, user_id, list_filter(user_properties, lambda x: x.key = 'up_mid')[1].value.string_value AS mid FROM s WHERE counted) x 
    UNION ALL
    SELECT 'session',  count(*) FROM (
        SELECT DISTINCT  user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS k, user_pseudo_id || coalesce(user_id, '') AS u, user_pseudo_id, user_id FROM s) x 
    UNION ALL
    SELECT 'page',  count(*) FROM s WHERE event_name = 'page_view' 
    UNION ALL
    SELECT 'event',  count(*) FROM s
    WHERE event_name IS NOT NULL AND event_name NOT IN (SELECT event_name FROM auto_event_names) 
    UNION ALL
    SELECT 'funnel',  count(*) FROM s
    WHERE t LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_kind = 'funnel') ESCAPE '\' 
    UNION ALL
    SELECT 'funnel_daily',  count(*) FROM s
    WHERE t LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_kind = 'funnel') ESCAPE '\' 
)
SELECT mart, CAST(today() AS DATE) AS "current_date", rows FROM c
