-- Session number (smallest seen) and first-visit flag per session key.
WITH s AS (SELECT user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key, min(list_filter(event_params, lambda x: x.key = 'ga_session_number')[1].value.int_value) AS session_number FROM web_events GROUP BY 1)
SELECT session_key, session_number, CASE WHEN session_number = 1 THEN 'Y' ELSE 'N' END AS is_first_visit_session
FROM s
