-- New and returning sessions and devices with a new session, per session start date.
WITH s AS (
    SELECT user_pseudo_id, list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS sid,
           bool_or(coalesce(list_filter(event_params, lambda x: x.key = 'ga_session_number')[1].value.int_value = 1, false)) AS is_new
    FROM web_events
    WHERE user_pseudo_id IS NOT NULL AND list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value IS NOT NULL
    GROUP BY 1, 2
)
SELECT DATE '1970-01-01' + CAST(floor(sid / 86400) AS INTEGER) AS start_date,
       count(*) FILTER (WHERE is_new) AS new_sessions,
       count(*) FILTER (WHERE NOT is_new) AS returning_sessions,
       count(DISTINCT user_pseudo_id) FILTER (WHERE is_new) AS new_devices
FROM s GROUP BY 1
