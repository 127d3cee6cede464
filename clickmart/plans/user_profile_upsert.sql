-- Device profiles over every shard: first and last event, rows, shards and latest login id.
SELECT user_pseudo_id,
       min(event_timestamp) AS first_seen_timestamp,
       max(event_timestamp) AS last_seen_timestamp,
       count(*) AS event_cnt,
       count(DISTINCT event_date) AS shard_cnt,
       arg_max(user_id, (event_timestamp, user_id)) FILTER (WHERE user_id IS NOT NULL AND user_id <> '') AS last_user_id
FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id
