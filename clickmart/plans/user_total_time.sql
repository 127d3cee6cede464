-- Sum of per-(user key, session id) spans, per user key.
WITH s AS (
    SELECT user_pseudo_id || coalesce(user_id, '') AS user_key, list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS sid, max(event_timestamp) - min(event_timestamp) AS span
    FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1, 2
)
SELECT user_key, CAST(sum(span) AS DOUBLE) / 1e6 AS total_session_seconds FROM s GROUP BY 1
