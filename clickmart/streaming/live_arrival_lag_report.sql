-- Deliveries, redeliveries, late arrivals and largest lag per arrival hour.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY event_date, event_timestamp, event_name, event_params, user_pseudo_id, user_id, platform, is_active_user, device, traffic_source, session_traffic_source_last_click, user_properties ORDER BY ingest_ts, delivery_id) AS rn,
           (epoch_us(ingest_ts) - event_timestamp) / 1e6 AS lag
    FROM live_events
)
SELECT make_timestamp(CAST(floor(epoch_us(ingest_ts) / 3600000000) AS BIGINT) * 3600000000) AS ingest_hour,
       count(*) AS delivered, count(*) FILTER (WHERE rn > 1) AS redelivered,
       count(*) FILTER (WHERE lag > 300) AS late_over_5min, max(lag) AS max_lag_seconds
FROM r GROUP BY 1
