-- Distinct page URLs reduced to their path.
WITH u AS (SELECT DISTINCT list_filter(event_params, lambda x: x.key = 'page_location')[1].value.string_value AS page_location FROM web_events)
SELECT page_location, coalesce(nullif(regexp_extract(page_location, '^(https?://[^/?#]+)?(/[^?#]*)', 2), ''), '/') AS clean_path
FROM u WHERE page_location IS NOT NULL
