-- Events that are neither automatically collected nor nameless.
SELECT event_date, event_timestamp, user_pseudo_id, event_name
FROM web_events
WHERE event_name IS NOT NULL AND event_name NOT IN (SELECT event_name FROM auto_event_names)
