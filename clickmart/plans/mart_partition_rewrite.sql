-- Session mart rows stored under yesterday and today, once each.
WITH n AS (
    SELECT count(*) AS rows FROM (
        SELECT DISTINCT user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS k, user_pseudo_id || coalesce(user_id, '') AS u, user_pseudo_id, user_id FROM web_events) x
)
SELECT CAST(today() - 1 AS DATE) AS "current_date", rows FROM n
UNION ALL
SELECT CAST(today() AS DATE), rows FROM n
