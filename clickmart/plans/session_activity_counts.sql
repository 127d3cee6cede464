-- Events and page views per (session key, user key).
SELECT user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key, user_pseudo_id || coalesce(user_id, '') AS user_key, count(*) AS event_cnt,
       count(*) FILTER (WHERE event_name = 'page_view') AS pageview_cnt
FROM web_events GROUP BY 1, 2
