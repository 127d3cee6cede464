-- Per shard: rows, repeats, late rows, missing fields and repeated bag keys.
WITH d AS (
    SELECT event_date, event_timestamp, event_name, event_params, user_pseudo_id, user_id, platform,
           is_active_user, device, traffic_source, session_traffic_source_last_click, user_properties,
           count(*) AS copies
    FROM web_events GROUP BY ALL
)
SELECT
    event_date,
    CAST(sum(copies) AS BIGINT) AS rows,
    CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
    CAST(coalesce(sum(copies) FILTER (WHERE event_date <> strftime(make_timestamp(event_timestamp + 32400000000), '%Y%m%d')), 0) AS BIGINT) AS late_rows,
    CAST(coalesce(sum(copies) FILTER (WHERE user_pseudo_id IS NULL), 0) AS BIGINT) AS null_device,
    CAST(coalesce(sum(copies) FILTER (WHERE event_name IS NULL), 0) AS BIGINT) AS null_event_name,
    CAST(coalesce(sum(copies) FILTER (WHERE NOT coalesce(len(list_filter(event_params, lambda x: x.key = 'ga_session_id')) > 0, false)), 0) AS BIGINT) AS no_session_id,
    CAST(coalesce(sum(copies) FILTER (WHERE event_params IS NULL OR len(event_params) = 0), 0) AS BIGINT) AS null_or_empty_params,
    CAST(coalesce(sum(copies) FILTER (WHERE coalesce(len(list_distinct(list_transform(event_params, lambda x: x.key))) < len(list_filter(event_params, lambda x: x.key IS NOT NULL)) OR len(list_filter(event_params, lambda x: x.key IS NULL)) > 1, false) OR coalesce(len(list_distinct(list_transform(user_properties, lambda x: x.key))) < len(list_filter(user_properties, lambda x: x.key IS NOT NULL)) OR len(list_filter(user_properties, lambda x: x.key IS NULL)) > 1, false)), 0) AS BIGINT) AS repeated_key_rows
FROM d GROUP BY event_date
