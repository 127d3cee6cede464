-- Four-level URL path hierarchy of every distinct page URL.
WITH u AS (SELECT DISTINCT list_filter(event_params, lambda x: x.key = 'page_location')[1].value.string_value AS page_location FROM web_events),
c AS (SELECT page_location, coalesce(nullif(regexp_extract(page_location, '^(https?://[^/?#]+)?(/[^?#]*)', 2), ''), '/') AS cp FROM u WHERE page_location IS NOT NULL),
s AS (SELECT *, regexp_extract_all(cp, '[^/]+') AS sg FROM c)
SELECT
    page_location,
    CASE WHEN len(sg) >= 1 THEN '/' || array_to_string(sg[1:1], '/') END AS page_loc_1depth,
    CASE WHEN len(sg) >= 2 THEN '/' || array_to_string(sg[1:2], '/') END AS page_loc_2depth,
    CASE WHEN len(sg) >= 3 THEN '/' || array_to_string(sg[1:3], '/') END AS page_loc_3depth,
    CASE WHEN len(sg) >= 4 THEN cp END AS page_loc_4depth
FROM s
