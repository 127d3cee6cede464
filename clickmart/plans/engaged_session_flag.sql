-- 'Y' when the largest session_engaged string of a session key is '1'.
SELECT user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key,
       CASE WHEN max(list_filter(event_params, lambda x: x.key = 'session_engaged')[1].value.string_value) = '1' THEN 'Y' ELSE 'N' END AS is_engaged_session
FROM web_events GROUP BY 1
