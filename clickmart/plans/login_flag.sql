-- Logged-in flag of every event.
SELECT event_timestamp, user_pseudo_id, user_id,
       CASE WHEN user_id IS NOT NULL AND user_id <> '' THEN 'Y' ELSE 'N' END AS is_login_yn
FROM web_events
