-- Sessions holding logged-in and other rows, with the first login time.
WITH r AS (
    SELECT user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key, event_timestamp AS ts, user_id,
           (user_id IS NOT NULL AND user_id <> '') AS logged
    FROM web_events WHERE user_pseudo_id IS NOT NULL
),
f AS (
    SELECT session_key, min(ts) FILTER (WHERE logged) AS first_login_timestamp,
           count(*) FILTER (WHERE NOT logged) AS others,
           count(DISTINCT user_id) FILTER (WHERE logged) AS login_ids
    FROM r GROUP BY session_key
)
SELECT f.session_key, f.first_login_timestamp,
    count(*) FILTER (WHERE NOT r.logged AND r.ts < f.first_login_timestamp) AS anonymous_events_before,
    count(*) FILTER (WHERE r.ts >= f.first_login_timestamp) AS events_after,
    f.login_ids
FROM f JOIN r ON f.session_key = r.session_key
WHERE f.first_login_timestamp IS NOT NULL AND f.others > 0
GROUP BY f.session_key, f.first_login_timestamp, f.login_ids
