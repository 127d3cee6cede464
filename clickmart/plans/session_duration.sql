-- First-to-last event span in seconds per session key.
SELECT user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key, (max(event_timestamp) - min(event_timestamp)) / 1e6 AS session_length_seconds
FROM web_events GROUP BY 1
