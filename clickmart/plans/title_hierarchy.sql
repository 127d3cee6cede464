-- Four-level trimmed title hierarchy of every distinct page title.
WITH u AS (SELECT DISTINCT list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value AS page_title FROM web_events),
p AS (
    SELECT page_title, list_transform(string_split(page_title, '>'), lambda x: regexp_replace(x, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS tp
    FROM u WHERE page_title IS NOT NULL
)
SELECT
    page_title,
    CASE WHEN len(tp) >= 1 THEN array_to_string(tp[1:1], '>') END AS page_title_1depth,
    CASE WHEN len(tp) >= 2 THEN array_to_string(tp[1:2], '>') END AS page_title_2depth,
    CASE WHEN len(tp) >= 3 THEN array_to_string(tp[1:3], '>') END AS page_title_3depth,
    CASE WHEN len(tp) >= 4 THEN array_to_string(tp, '>') END AS page_title_4depth
FROM p
