-- Earliest event of each user key.
SELECT user_pseudo_id || coalesce(user_id, '') AS user_key, make_timestamp(min(event_timestamp)) AS first_touch_timestamp
FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1
