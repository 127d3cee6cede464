-- Set-aside rows per shard and first failing reason.
WITH r AS (
    SELECT event_date,
        CASE WHEN user_pseudo_id IS NULL THEN 'no_device'
             WHEN event_name IS NULL THEN 'no_event_name'
             WHEN event_params IS NULL OR len(event_params) = 0 THEN 'no_params' END AS reason
    FROM web_events
)
SELECT event_date, reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY event_date, reason
