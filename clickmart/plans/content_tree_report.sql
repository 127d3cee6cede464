-- Page views, sessions and devices at every level of the title and URL trees.
WITH base AS (
    SELECT user_pseudo_id AS device, user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS s,
           list_transform(string_split(list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value, '>'),
               lambda x: regexp_replace(x, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS tp,
           list_filter(event_params, lambda x: x.key = 'page_location')[1].value.string_value AS url,
           CASE WHEN url IS NOT NULL THEN coalesce(nullif(regexp_extract(url, '^(https?://[^/?#]+)?(/[^?#]*)', 2), ''), '/') END AS cp,
           regexp_extract_all(cp, '[^/]+') AS sg
    FROM web_events WHERE event_name = 'page_view'
),
placed AS (
    SELECT unnest(['title', 'url']) AS tree, 0 AS level, '' AS node, s, device FROM base
    UNION ALL SELECT 'title', k, array_to_string(CASE WHEN k < 4 THEN tp[1:k] ELSE tp END, '>'), s, device
    FROM base, range(1, 5) r(k) WHERE len(tp) >= k
    UNION ALL SELECT 'url', k, CASE WHEN k < 4 THEN '/' || array_to_string(sg[1:k], '/') ELSE cp END, s, device
    FROM base, range(1, 5) r(k) WHERE len(sg) >= k
)
SELECT tree, level, node, count(*) AS page_views, count(DISTINCT s) AS sessions, count(DISTINCT device) AS devices
FROM placed GROUP BY ALL
