-- Sessions, bounces and bounce rate per landing page URL.
WITH r AS (
    SELECT user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key, event_timestamp AS ts, event_name, nullif(regexp_extract(list_filter(event_params, lambda x: x.key = 'page_location')[1].value.string_value, '^[^?#]+'), '') AS url
    FROM web_events WHERE user_pseudo_id IS NOT NULL
),
s AS (
    SELECT session_key,
           arg_min(url, (ts, url)) FILTER (WHERE event_name = 'page_view' AND url IS NOT NULL) AS landing_page_path,
           count(*) FILTER (WHERE event_name = 'page_view') AS views
    FROM r GROUP BY session_key
)
SELECT landing_page_path, count(*) AS sessions, count(*) FILTER (WHERE views = 1) AS bounces,
       count(*) FILTER (WHERE views = 1) / count(*) AS bounce_rate
FROM s WHERE landing_page_path IS NOT NULL GROUP BY landing_page_path
