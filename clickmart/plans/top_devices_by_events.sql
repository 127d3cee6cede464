-- Twenty busiest devices with share of all rows, sessions and active days.
WITH d AS (
    SELECT user_pseudo_id, count(*) AS events,
           count(DISTINCT list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value) AS sessions,
           count(DISTINCT (DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER))) AS active_days
    FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1
),
r AS (SELECT *, row_number() OVER (ORDER BY events DESC, user_pseudo_id) AS rk FROM d)
SELECT CAST(rk AS INTEGER) AS rank, user_pseudo_id, events,
       events / (SELECT count(*) FROM web_events) AS share, sessions, active_days
FROM r WHERE rk <= 20
