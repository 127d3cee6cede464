-- Every row of the newest shard, unchanged.
SELECT * FROM web_events WHERE event_date = (SELECT max(event_date) FROM web_events)
