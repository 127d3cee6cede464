-- Distinct page URLs cut before their query string or fragment.
WITH u AS (SELECT DISTINCT list_filter(event_params, lambda x: x.key = 'page_location')[1].value.string_value AS page_location FROM web_events)
SELECT page_location, nullif(regexp_extract(page_location, '^[^?#]+'), '') AS page_path
FROM u WHERE page_location IS NOT NULL
