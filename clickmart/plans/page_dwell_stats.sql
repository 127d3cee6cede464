-- Mean and longest dwell per title over views followed by another view.
WITH r AS (
    SELECT user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key, event_timestamp AS ts, list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value AS page_title
    FROM web_events WHERE event_name = 'page_view'
),
o AS (
    SELECT *, lead(ts) OVER (PARTITION BY session_key ORDER BY ts, page_title NULLS FIRST) AS next_ts FROM r
)
SELECT page_title, count(*) AS timed_views, avg((next_ts - ts) / 1e6) AS avg_stay_seconds,
       max((next_ts - ts) / 1e6) AS max_stay_seconds
FROM o WHERE next_ts IS NOT NULL GROUP BY page_title
