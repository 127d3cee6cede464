-- Rows, rows without device or session id, and time range per shard.
SELECT event_date, count(*) AS rows,
       count(*) FILTER (WHERE user_pseudo_id IS NULL) AS rows_without_device,
       count(*) FILTER (WHERE NOT coalesce(len(list_filter(event_params, lambda x: x.key = 'ga_session_id')) > 0, false)) AS rows_without_session_id,
       min(event_timestamp) AS first_event_timestamp, max(event_timestamp) AS last_event_timestamp
FROM web_events GROUP BY event_date
