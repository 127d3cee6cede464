-- Keys held by two or more elements of one bag, and rows where their values differ.
WITH f AS (
    SELECT 'event_params' AS bag, k AS key,
           len(list_distinct(list_transform(list_filter(event_params, lambda e: e.key = k), lambda e: e.value))) > 1 AS differs
    FROM (
        SELECT event_params, unnest(list_filter(list_distinct(list_transform(event_params, lambda x: x.key)),
                                      lambda k: len(list_filter(event_params, lambda e: e.key = k)) > 1)) AS k
        FROM web_events
    )
    UNION ALL
    SELECT 'user_properties' AS bag, k AS key,
           len(list_distinct(list_transform(list_filter(user_properties, lambda e: e.key = k), lambda e: e.value))) > 1 AS differs
    FROM (
        SELECT user_properties, unnest(list_filter(list_distinct(list_transform(user_properties, lambda x: x.key)),
                                      lambda k: len(list_filter(user_properties, lambda e: e.key = k)) > 1)) AS k
        FROM web_events
    )
)
SELECT bag, key, count(*) AS rows, count(*) FILTER (WHERE differs) AS differing_rows
FROM f GROUP BY bag, key
