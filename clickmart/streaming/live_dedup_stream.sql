-- The earliest delivered copy (by ingest time, then delivery id) of every event of the feed.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY event_date, event_timestamp, event_name, event_params, user_pseudo_id, user_id, platform, is_active_user, device, traffic_source, session_traffic_source_last_click, user_properties ORDER BY ingest_ts, delivery_id) AS rn
    FROM live_events
)
SELECT delivery_id, ingest_ts, event_date, event_timestamp, event_name, user_pseudo_id, user_id
FROM r WHERE rn = 1
