-- Moves between consecutive trimmed page titles within sessions.
WITH r AS (
    SELECT user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key, event_timestamp AS ts,
           regexp_replace(list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS title
    FROM web_events WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL
),
o AS (
    SELECT session_key, title AS from_title,
           lead(title) OVER w AS to_title, lead(ts) OVER w AS next_ts
    FROM r WINDOW w AS (PARTITION BY session_key ORDER BY ts, title NULLS FIRST)
)
SELECT from_title, to_title, count(*) AS transitions, count(DISTINCT session_key) AS sessions
FROM o WHERE next_ts IS NOT NULL AND from_title IS NOT NULL AND to_title IS NOT NULL
GROUP BY from_title, to_title
