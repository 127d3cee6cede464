-- Quartiles of the time on each page; the last view of a session counts as lasting at least to its last event.
WITH base AS (
    SELECT event_name, event_timestamp AS t, user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS s,
           array_to_string(list_transform(string_split(list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value, '>'),
               lambda x: regexp_replace(x, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '>') AS page
    FROM web_events
),
ends AS (SELECT s, max(t) AS last FROM base WHERE s IS NOT NULL GROUP BY s),
views AS (SELECT DISTINCT s, t, page FROM base WHERE event_name = 'page_view' AND s IS NOT NULL),
times AS (
    SELECT page, coalesce(lead(t) OVER w, last) - t AS v, lead(t) OVER w IS NOT NULL AS complete
    FROM views JOIN ends USING (s) WINDOW w AS (PARTITION BY s ORDER BY t, page NULLS FIRST)
),
left_at AS (SELECT page, v, count(*) AS c FROM times WHERE complete GROUP BY ALL),
risk AS (
    SELECT a.page, a.v, a.c, count(*) AS n FROM left_at a JOIN times b ON a.page IS NOT DISTINCT FROM b.page AND b.v >= a.v GROUP BY ALL
),
survival AS (SELECT page, v, product(1 - c / n) OVER (PARTITION BY page ORDER BY v) - 1e-9 AS share FROM risk),
quartiles AS (
    SELECT page, min(v) FILTER (share <= 0.75) / 1e6 AS q25, min(v) FILTER (share <= 0.5) / 1e6 AS q50,
           min(v) FILTER (share <= 0.25) / 1e6 AS q75
    FROM survival GROUP BY page
)
SELECT times.page, count(*) AS views, count(*) FILTER (complete) AS complete_views,
       any_value(q25) AS q25_seconds, any_value(q50) AS median_seconds, any_value(q75) AS q75_seconds
FROM times LEFT JOIN quartiles ON times.page IS NOT DISTINCT FROM quartiles.page
GROUP BY times.page
