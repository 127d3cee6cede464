-- Page-view events.
SELECT event_date, event_timestamp, user_pseudo_id, event_name
FROM web_events WHERE event_name = 'page_view'
