-- Time-ordered page-view URLs (query and fragment cut) per session key.
WITH r AS (
    SELECT user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key, event_timestamp AS ts, event_name, nullif(regexp_extract(list_filter(event_params, lambda x: x.key = 'page_location')[1].value.string_value, '^[^?#]+'), '') AS url FROM web_events
)
SELECT
    session_key,
    coalesce(list(url ORDER BY ts, url) FILTER (WHERE event_name = 'page_view' AND url IS NOT NULL), []) AS page_path,
    count(*) FILTER (WHERE event_name = 'page_view' AND url IS NOT NULL) AS page_views_with_url
FROM r GROUP BY session_key
