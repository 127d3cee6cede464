-- Distinct non-NULL session ids per user key.
SELECT user_pseudo_id || coalesce(user_id, '') AS user_key, count(DISTINCT list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value) AS session_cnt
FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1
