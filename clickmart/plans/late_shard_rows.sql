-- Rows per (shard date, Korea-time event date) where the two differ.
WITH r AS (SELECT event_date, strftime(make_timestamp(event_timestamp + 32400000000), '%Y%m%d') AS event_day FROM web_events)
SELECT event_date, event_day, count(*) AS rows,
       CAST(date_diff('day', strptime(event_day, '%Y%m%d'), strptime(event_date, '%Y%m%d')) AS INTEGER) AS days_late
FROM r WHERE event_date <> event_day GROUP BY event_date, event_day
