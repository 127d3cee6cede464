-- User mart in join form: counts over rows holding a ga_session_id entry per
-- (user key, device, login id, customer number); total time and first touch
-- over all rows of the user key, joined back.
WITH r AS (
    SELECT
        e.user_pseudo_id || coalesce(e.user_id, '') AS user_key,
        e.user_pseudo_id AS client_id,
        e.user_id,
        list_filter(e.user_properties, lambda x: x.key = 'up_mid')[1].value.string_value AS mid,
        list_filter(e.user_properties, lambda x: x.key = 'up_platform_Channel')[1].value.string_value AS platform_channel,
        list_filter(e.user_properties, lambda x: x.key = 'up_gender')[1].value.string_value AS gender,
        list_filter(e.user_properties, lambda x: x.key = 'up_age')[1].value.string_value AS age,
        e.device.operating_system AS operating_system,
        e.traffic_source.source AS traffic_source,
        e.traffic_source.medium AS traffic_medium,
        e.traffic_source.name AS traffic_campaign,
        coalesce(len(list_filter(e.event_params, lambda x: x.key = 'ga_session_id')) > 0, false) AS counted,
        list_filter(e.event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS sid,
        e.event_timestamp AS ts,
        e.event_name,
        list_filter(e.event_params, lambda x: x.key = 'page_title')[1].value.string_value AS page_title,
        e.is_active_user
    FROM web_events e
),
spans AS (
    SELECT user_key, sid, max(ts) - min(ts) AS span, min(ts) AS lo
    FROM r WHERE user_key IS NOT NULL GROUP BY ALL
),
totals AS (
    SELECT user_key, sum(span) AS span, min(lo) AS first_ts FROM spans GROUP BY user_key
),
rules AS (
    SELECT rule_name, event_name_like AS en, page_title_like AS pt, page_view_only AS pv
    FROM kpi_rules WHERE rule_kind = 'kpi'
),
hits AS (
    SELECT
        r.user_key, r.client_id, r.user_id, r.mid, k.rule_name,
        coalesce(
            (k.en IS NULL OR r.event_name LIKE k.en ESCAPE '\')
            AND (k.pt IS NULL OR r.page_title LIKE k.pt ESCAPE '\')
            AND (NOT k.pv OR r.event_name = 'page_view'),
            false
        ) AS hit
    FROM r CROSS JOIN rules k
    WHERE r.counted
),
kpi AS (
    SELECT
        user_key, client_id, user_id, mid,
        count(*) FILTER (WHERE hit AND rule_name = 'calculator') AS c1,
        count(*) FILTER (WHERE hit AND rule_name = 'purchase') AS c2,
        count(*) FILTER (WHERE hit AND rule_name = 'detail_click') AS c3,
        count(*) FILTER (WHERE hit AND rule_name = 'detail_view') AS c4,
        count(*) FILTER (WHERE hit AND rule_name = 'counsel') AS c5
    FROM hits
    GROUP BY ALL
),
main AS (
    SELECT
        user_key, client_id, user_id, mid,
        min(platform_channel) AS platform_channel,
        min(gender) AS gender,
        min(age) AS age,
        min(operating_system) AS operating_system,
        min(traffic_source) AS traffic_source,
        min(traffic_medium) AS traffic_medium,
        min(traffic_campaign) AS traffic_campaign,
        count(*) AS user_event_cnt,
        count(*) FILTER (WHERE event_name = 'page_view') AS user_pageview_cnt,
        count(DISTINCT sid) AS user_session_cnt,
        bool_or(is_active_user) AS is_active_user
    FROM r
    WHERE counted
    GROUP BY ALL
)
SELECT
    m.user_key, m.client_id, m.user_id, m.mid, m.platform_channel, m.gender, m.age, m.operating_system,
    m.traffic_source, m.traffic_medium, m.traffic_campaign,
    make_timestamp(t.first_ts) AS user_first_touch_timestamp,
    m.user_event_cnt,
    m.user_pageview_cnt,
    m.user_session_cnt,
    coalesce(CAST(t.span AS DOUBLE) / 1e6, 0.0) AS user_total_session_time,
    k.c1 AS user_calc_cnt,
    k.c2 AS user_purchase_cnt,
    k.c3 AS user_detail_btn_click_cnt,
    k.c4 AS user_detail_view_cnt,
    k.c5 AS user_counsel_cnt,
    m.is_active_user,
    CASE WHEN m.user_id IS NOT NULL AND m.user_id <> '' THEN 'Y' ELSE 'N' END AS is_login_yn,
    CAST(today() AS DATE) AS "current_date"
FROM main m
LEFT JOIN totals t ON m.user_key = t.user_key
LEFT JOIN kpi k
    ON m.user_key IS NOT DISTINCT FROM k.user_key AND m.client_id IS NOT DISTINCT FROM k.client_id
   AND m.user_id IS NOT DISTINCT FROM k.user_id AND m.mid IS NOT DISTINCT FROM k.mid
