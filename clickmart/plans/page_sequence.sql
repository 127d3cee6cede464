-- Order, count, dwell, landing and exit flags of page views per session key.
WITH r AS (
    SELECT user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key, event_timestamp, list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value AS page_title
    FROM web_events WHERE event_name = 'page_view'
),
o AS (
    SELECT *,
        row_number() OVER w AS page_order,
        lead(event_timestamp) OVER w AS next_ts,
        count(*) OVER (PARTITION BY session_key) AS n
    FROM r
    WINDOW w AS (PARTITION BY session_key ORDER BY event_timestamp, page_title NULLS FIRST)
)
SELECT session_key, event_timestamp, page_title,
    CAST(page_order AS BIGINT) AS page_order,
    CAST(n AS BIGINT) AS session_page_count,
    CASE WHEN n = 1 THEN 0.0 WHEN next_ts IS NULL THEN -1.0 ELSE (next_ts - event_timestamp) / 1e6 END AS page_stay_seconds,
    CASE WHEN page_order = 1 THEN 'Y' ELSE 'N' END AS is_landing_page,
    CASE WHEN next_ts IS NULL AND n > 1 THEN 'Y' ELSE 'N' END AS is_last_page
FROM o
