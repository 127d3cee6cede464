-- Whether each user key was ever flagged active.
SELECT user_pseudo_id || coalesce(user_id, '') AS user_key, bool_or(is_active_user) AS is_active_user
FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1
