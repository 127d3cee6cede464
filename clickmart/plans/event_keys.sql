-- User, session, event, page and funnel keys of every event.
WITH k AS (
    SELECT *, coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS s, CAST(event_timestamp AS VARCHAR) AS t, list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value AS p
    FROM web_events
)
SELECT
    event_timestamp,
    user_pseudo_id || coalesce(user_id, '') AS user_key,
    user_pseudo_id || s AS session_key,
    event_name || user_pseudo_id || s || t AS event_key,
    p || user_pseudo_id || s || t AS page_key,
    t || user_pseudo_id || s AS funnel_key
FROM k
