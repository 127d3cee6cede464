-- Landing, second and last page-view URL per session key.
WITH r AS (
    SELECT user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key, event_timestamp AS ts, event_name, nullif(regexp_extract(list_filter(event_params, lambda x: x.key = 'page_location')[1].value.string_value, '^[^?#]+'), '') AS url FROM web_events
),
p AS (
    SELECT session_key, url,
        row_number() OVER (PARTITION BY session_key ORDER BY ts, url) AS rn,
        count(*) OVER (PARTITION BY session_key) AS n
    FROM r WHERE event_name = 'page_view' AND url IS NOT NULL
),
k AS (SELECT DISTINCT session_key FROM r)
SELECT k.session_key,
    max(p.url) FILTER (WHERE p.rn = 1) AS landing_page_path,
    max(p.url) FILTER (WHERE p.rn = 2) AS second_page_path,
    max(p.url) FILTER (WHERE p.rn = p.n) AS last_page_path
FROM k LEFT JOIN p ON k.session_key IS NOT DISTINCT FROM p.session_key
GROUP BY k.session_key
