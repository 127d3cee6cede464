-- One row per ga_session_id element of every event's parameters.
WITH u AS (
    SELECT event_timestamp, user_pseudo_id, user_id, event_name, unnest(event_params) AS p
    FROM web_events
)
SELECT event_timestamp, user_pseudo_id, user_id, event_name, p.value.int_value AS session_id
FROM u WHERE p.key = 'ga_session_id'
