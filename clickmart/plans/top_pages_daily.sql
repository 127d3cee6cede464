-- Ten most viewed page titles per UTC day.
WITH v AS (
    SELECT (DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER)) AS day, list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value AS page_title, count(*) AS views
    FROM web_events
    WHERE event_name = 'page_view' AND list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value IS NOT NULL
    GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, page_title) AS rk FROM v)
SELECT day, CAST(rk AS INTEGER) AS rank, page_title, views FROM r WHERE rk <= 10
