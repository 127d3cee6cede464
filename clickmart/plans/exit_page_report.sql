-- Views, exits and exit rate per page title.
WITH r AS (
    SELECT user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key, event_timestamp AS ts, list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value AS page_title
    FROM web_events WHERE event_name = 'page_view'
),
o AS (
    SELECT *, row_number() OVER w AS pos, lead(ts) OVER w AS next_ts
    FROM r WINDOW w AS (PARTITION BY session_key ORDER BY ts, page_title NULLS FIRST)
)
SELECT page_title, count(*) AS views,
       count(*) FILTER (WHERE next_ts IS NULL AND pos > 1) AS exits,
       count(*) FILTER (WHERE next_ts IS NULL AND pos > 1) / count(*) AS exit_rate
FROM o GROUP BY page_title
