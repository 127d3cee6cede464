-- Top-level category and row count of every distinct event name.
SELECT event_name, split_part(event_name, '/', 1) AS event_name_1depth, count(*) AS events
FROM web_events WHERE event_name IS NOT NULL GROUP BY event_name
