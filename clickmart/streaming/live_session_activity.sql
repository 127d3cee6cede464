-- Activity per session key over the distinct events of the feed.
WITH d AS (SELECT DISTINCT event_date, event_timestamp, event_name, event_params, user_pseudo_id, user_id, platform, is_active_user, device, traffic_source, session_traffic_source_last_click, user_properties FROM live_events)
SELECT user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key, count(*) AS events,
       count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
       min(event_timestamp) AS first_event_timestamp, max(event_timestamp) AS last_event_timestamp,
       (max(event_timestamp) - min(event_timestamp)) / 1e6 AS session_seconds
FROM d GROUP BY 1
