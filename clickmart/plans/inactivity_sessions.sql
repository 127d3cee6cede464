-- Visits per device split at gaps over 30 minutes, with tagged session ids.
WITH r AS (
    SELECT user_pseudo_id, event_timestamp AS ts, list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS sid
    FROM web_events WHERE user_pseudo_id IS NOT NULL
),
g AS (
    SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_pseudo_id ORDER BY ts) IS NULL
                     OR ts - lag(ts) OVER (PARTITION BY user_pseudo_id ORDER BY ts) > 1800000000
                   THEN 1 ELSE 0 END AS start
    FROM r
),
v AS (
    SELECT *, sum(start) OVER (PARTITION BY user_pseudo_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_seq
    FROM g
)
SELECT user_pseudo_id, CAST(visit_seq AS BIGINT) AS visit_seq, min(ts) AS visit_start, max(ts) AS visit_end,
       count(*) AS events, count(DISTINCT sid) AS tagged_sessions
FROM v GROUP BY user_pseudo_id, visit_seq
