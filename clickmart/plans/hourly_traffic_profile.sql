-- Events, page views and devices by Korea-time ISO weekday and hour.
WITH r AS (SELECT *, make_timestamp(event_timestamp + 32400000000) AS local_ts FROM web_events)
SELECT
    CAST(isodow(local_ts) AS INTEGER) AS weekday,
    CAST(hour(local_ts) AS INTEGER) AS hour,
    count(*) AS events,
    count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
    count(DISTINCT user_pseudo_id) AS devices,
    count(*) / (SELECT count(*) FROM web_events) AS share_of_events
FROM r GROUP BY 1, 2
