-- Distinct events of the feed per shard date, with their time range.
WITH d AS (SELECT DISTINCT event_date, event_timestamp, event_name, event_params, user_pseudo_id, user_id, platform, is_active_user, device, traffic_source, session_traffic_source_last_click, user_properties FROM live_events)
SELECT event_date, count(*) AS rows, min(event_timestamp) AS first_event_timestamp,
       max(event_timestamp) AS last_event_timestamp
FROM d GROUP BY event_date
