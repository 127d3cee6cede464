-- Presence and value slots of every attribute key in each bag.
WITH x AS (
    SELECT 'event_params' AS bag, e.key AS key,
           list_position(list_transform(event_params, lambda x: x.key), e.key) = pos AS first,
           e.value.string_value AS s, e.value.int_value AS i
    FROM (SELECT event_params, unnest(event_params) AS e, generate_subscripts(event_params, 1) AS pos FROM web_events)
    UNION ALL
    SELECT 'user_properties' AS bag, e.key AS key,
           list_position(list_transform(user_properties, lambda x: x.key), e.key) = pos AS first,
           e.value.string_value AS s, e.value.int_value AS i
    FROM (SELECT user_properties, unnest(user_properties) AS e, generate_subscripts(user_properties, 1) AS pos FROM web_events)
)
SELECT bag, key,
       count(*) FILTER (WHERE first) AS rows,
       count(*) FILTER (WHERE first) / (SELECT count(*) FROM web_events) AS share,
       count(*) FILTER (WHERE s IS NOT NULL) AS string_slot,
       count(*) FILTER (WHERE i IS NOT NULL) AS int_slot,
       count(*) FILTER (WHERE (s IS NULL AND i IS NULL) OR s = '') AS empty_values
FROM x WHERE key IS NOT NULL GROUP BY bag, key
