-- Rows occurring more than once, with their number of copies.
SELECT event_date, event_timestamp, user_pseudo_id, event_name, copies FROM (
    SELECT event_date, event_timestamp, event_name, event_params, user_pseudo_id, user_id, platform,
           is_active_user, device, traffic_source, session_traffic_source_last_click, user_properties,
           count(*) AS copies
    FROM web_events GROUP BY ALL
) WHERE copies > 1
