-- Non-empty path segments of every distinct page URL.
WITH u AS (SELECT DISTINCT list_filter(event_params, lambda x: x.key = 'page_location')[1].value.string_value AS page_location FROM web_events),
c AS (SELECT page_location, regexp_extract_all(coalesce(nullif(regexp_extract(page_location, '^(https?://[^/?#]+)?(/[^?#]*)', 2), ''), '/'), '[^/]+') AS segments FROM u WHERE page_location IS NOT NULL)
SELECT page_location, segments, CAST(len(segments) AS BIGINT) AS segment_cnt FROM c
