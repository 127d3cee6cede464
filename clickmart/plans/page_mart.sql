-- Page mart: page views ordered within their session key, with title and URL
-- levels, dwell seconds, landing and exit flags and the last-click campaign.
WITH pv AS (
    SELECT
        e.event_timestamp,
        e.user_pseudo_id,
        coalesce(CAST(list_filter(e.event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS s,
        e.user_pseudo_id || coalesce(e.user_id, '') AS user_key,
        list_filter(e.event_params, lambda x: x.key = 'page_title')[1].value.string_value AS page_title,
        list_filter(e.event_params, lambda x: x.key = 'page_location')[1].value.string_value AS page_location,
        list_filter(e.event_params, lambda x: x.key = 'page_referrer')[1].value.string_value AS page_referrer,
        e.session_traffic_source_last_click.manual_campaign.source AS session_source,
        e.session_traffic_source_last_click.manual_campaign.medium AS session_medium,
        e.session_traffic_source_last_click.manual_campaign.campaign_name AS session_campaign,
        e.session_traffic_source_last_click.manual_campaign.term AS session_term,
        e.session_traffic_source_last_click.manual_campaign.content AS session_content,
        list_filter(e.user_properties, lambda x: x.key = 'up_platform_Channel')[1].value.string_value AS platform_channel
    FROM web_events e
    WHERE e.event_name = 'page_view'
),
keyed AS (
    SELECT
        *,
        user_pseudo_id || s AS session_key,
        page_title || user_pseudo_id || s || CAST(event_timestamp AS VARCHAR) AS page_key,
        nullif(regexp_extract(page_location, '^[^?#]+'), '') AS page_path
    FROM pv
),
ordered AS (
    SELECT
        *,
        row_number() OVER w AS page_order,
        lead(event_timestamp) OVER w AS next_ts,
        count(*) OVER (PARTITION BY session_key) AS n
    FROM keyed
    WINDOW w AS (
        PARTITION BY session_key
        ORDER BY event_timestamp NULLS FIRST,
                 page_title NULLS FIRST,
                 page_location NULLS FIRST,
                 user_key NULLS FIRST,
                 page_key NULLS FIRST,
                 page_referrer NULLS FIRST,
                 session_source NULLS FIRST,
                 session_medium NULLS FIRST,
                 session_campaign NULLS FIRST,
                 session_term NULLS FIRST,
                 session_content NULLS FIRST,
                 platform_channel NULLS FIRST
    )
),
parsed AS (
    SELECT
        *,
        list_transform(
            string_split(page_title, '>'),
            lambda x: regexp_replace(x, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')
        ) AS tp,
        coalesce(nullif(regexp_extract(page_path, '^(https?://[^/?#]+)?(/[^?#]*)', 2), ''), '/') AS cp
    FROM ordered
),
segmented AS (
    SELECT *, regexp_extract_all(cp, '[^/]+') AS sg FROM parsed
)
SELECT
    page_key, user_key, session_key, event_timestamp, page_title, page_location, page_path, page_referrer,
    CAST(page_order AS BIGINT) AS page_order,
    CASE WHEN len(tp) >= 1 THEN array_to_string(tp[1:1], '>') END AS page_title_1depth,
    CASE WHEN len(tp) >= 2 THEN array_to_string(tp[1:2], '>') END AS page_title_2depth,
    CASE WHEN len(tp) >= 3 THEN array_to_string(tp[1:3], '>') END AS page_title_3depth,
    CASE WHEN len(tp) >= 4 THEN array_to_string(tp, '>') END AS page_title_4depth,
    CASE WHEN len(sg) >= 1 THEN '/' || array_to_string(sg[1:1], '/') END AS page_loc_1depth,
    CASE WHEN len(sg) >= 2 THEN '/' || array_to_string(sg[1:2], '/') END AS page_loc_2depth,
    CASE WHEN len(sg) >= 3 THEN '/' || array_to_string(sg[1:3], '/') END AS page_loc_3depth,
    CASE WHEN len(sg) >= 4 THEN cp END AS page_loc_4depth,
    CASE
        WHEN n = 1 THEN 0.0
        WHEN next_ts IS NULL THEN -1.0
        ELSE (next_ts - event_timestamp) / 1e6
    END AS page_stay_seconds,
    CASE WHEN page_order = 1 THEN 'Y' ELSE 'N' END AS is_landing_page,
    CASE WHEN next_ts IS NULL AND n > 1 THEN 'Y' ELSE 'N' END AS is_last_page,
    session_source, session_medium, session_campaign, session_term, session_content, platform_channel,
    CAST(today() AS DATE) AS "current_date"
FROM segmented
