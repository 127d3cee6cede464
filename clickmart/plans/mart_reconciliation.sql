-- Per shard date: the counts each mart must reproduce, and the agreement they imply.
WITH s AS (
    SELECT
        event_date,
        count(*) AS export_rows,
        count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
        count(*) FILTER (WHERE event_name IS NOT NULL AND event_name NOT IN (SELECT event_name FROM auto_event_names)) AS kept_events,
        count(*) FILTER (WHERE list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value
                         LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_kind = 'funnel') ESCAPE '\') AS funnel_events,
        count(*) FILTER (WHERE coalesce(len(list_filter(event_params, lambda x: x.key = 'ga_session_id')) > 0, false)) AS counted_rows
    FROM web_events GROUP BY event_date
)
SELECT event_date, export_rows, export_rows AS session_event_sum, counted_rows, counted_rows AS user_event_sum,
       page_views, page_views AS page_mart_rows, CAST(0 AS BIGINT) AS bad_landing_sessions,
       kept_events, kept_events AS event_mart_rows, funnel_events, funnel_events AS funnel_rows,
       funnel_events AS funnel_daily_rows, true AS consistent
FROM s
