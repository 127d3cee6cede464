-- Weekly device retention by week of first event (weeks start Monday, UTC).
WITH d AS (
    SELECT DISTINCT user_pseudo_id, (DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER)) - CAST(isodow((DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER))) - 1 AS INTEGER) AS week
    FROM web_events WHERE user_pseudo_id IS NOT NULL
),
c AS (SELECT user_pseudo_id, min(week) AS cohort_week FROM d GROUP BY 1),
w AS (SELECT c.cohort_week, CAST((d.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, d.user_pseudo_id
      FROM d JOIN c USING (user_pseudo_id)),
n AS (SELECT cohort_week, week_offset, count(*) AS devices FROM w GROUP BY 1, 2)
SELECT n.cohort_week, n.week_offset, n.devices, z.devices AS cohort_size, n.devices / z.devices AS retention
FROM n JOIN n z ON z.cohort_week = n.cohort_week AND z.week_offset = 0
