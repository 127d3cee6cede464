-- Distinct page-view events and devices per event hour and title.
WITH d AS (SELECT DISTINCT event_date, event_timestamp, event_name, event_params, user_pseudo_id, user_id, platform, is_active_user, device, traffic_source, session_traffic_source_last_click, user_properties FROM live_events WHERE event_name = 'page_view')
SELECT date_trunc('hour', make_timestamp(event_timestamp)) AS hour_start, list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value AS page_title,
       count(*) AS views, count(DISTINCT user_pseudo_id) AS devices
FROM d GROUP BY 1, 2
