-- Session mart in join form: counts per (session key, user key, device, login
-- id), the page list by window, and the duration per session key joined back.
WITH r AS (
    SELECT
        e.user_pseudo_id || coalesce(CAST(list_filter(e.event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key,
        e.user_pseudo_id || coalesce(e.user_id, '') AS user_key,
        e.user_pseudo_id AS client_id,
        e.user_id,
        list_filter(e.event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS sid,
        list_filter(e.event_params, lambda x: x.key = 'ga_session_number')[1].value.int_value AS session_number,
        e.platform,
        e.device.operating_system AS operating_system,
        e.session_traffic_source_last_click.manual_campaign.source AS traffic_source,
        e.session_traffic_source_last_click.manual_campaign.medium AS traffic_medium,
        e.session_traffic_source_last_click.manual_campaign.campaign_name AS traffic_campaign,
        e.session_traffic_source_last_click.manual_campaign.term AS traffic_term,
        e.session_traffic_source_last_click.manual_campaign.content AS traffic_content,
        e.event_name,
        list_filter(e.event_params, lambda x: x.key = 'page_title')[1].value.string_value AS page_title,
        nullif(regexp_extract(list_filter(e.event_params, lambda x: x.key = 'page_location')[1].value.string_value, '^[^?#]+'), '') AS url,
        list_filter(e.event_params, lambda x: x.key = 'session_engaged')[1].value.string_value AS engaged,
        e.event_timestamp AS ts
    FROM web_events e
),
rules AS (
    SELECT rule_name, event_name_like AS en, page_title_like AS pt, page_view_only AS pv
    FROM kpi_rules WHERE rule_kind = 'kpi'
),
hits AS (
    SELECT
        r.session_key, r.user_key, r.client_id, r.user_id, k.rule_name,
        coalesce(
            (k.en IS NULL OR r.event_name LIKE k.en ESCAPE '\')
            AND (k.pt IS NULL OR r.page_title LIKE k.pt ESCAPE '\')
            AND (NOT k.pv OR r.event_name = 'page_view'),
            false
        ) AS hit
    FROM r CROSS JOIN rules k
),
kpi AS (
    SELECT
        session_key, user_key, client_id, user_id,
        count(*) FILTER (WHERE hit AND rule_name = 'calculator') AS c1,
        count(*) FILTER (WHERE hit AND rule_name = 'purchase') AS c2,
        count(*) FILTER (WHERE hit AND rule_name = 'detail_click') AS c3,
        count(*) FILTER (WHERE hit AND rule_name = 'detail_view') AS c4,
        count(*) FILTER (WHERE hit AND rule_name = 'counsel') AS c5
    FROM hits
    GROUP BY ALL
),
pages AS (
    SELECT
        session_key, user_key, client_id, user_id, url,
        row_number() OVER g AS rn,
        count(*) OVER (PARTITION BY session_key, user_key, client_id, user_id) AS n
    FROM r
    WHERE event_name = 'page_view' AND url IS NOT NULL
    WINDOW g AS (PARTITION BY session_key, user_key, client_id, user_id ORDER BY ts, url)
),
pg AS (
    SELECT
        session_key, user_key, client_id, user_id,
        max(url) FILTER (WHERE rn = 1) AS landing_page_path,
        max(url) FILTER (WHERE rn = 2) AS second_page_path,
        max(url) FILTER (WHERE rn = n) AS last_page_path
    FROM pages
    GROUP BY ALL
),
dur AS (
    SELECT session_key, (max(ts) - min(ts)) / 1e6 AS d
    FROM r WHERE session_key IS NOT NULL GROUP BY session_key
),
main AS (
    SELECT
        session_key, user_key, client_id, user_id,
        min(sid) AS sid,
        min(platform) AS platform_channel,
        min(operating_system) AS operating_system,
        min(traffic_source) AS traffic_source,
        min(traffic_medium) AS traffic_medium,
        min(traffic_campaign) AS traffic_campaign,
        min(traffic_term) AS traffic_term,
        min(traffic_content) AS traffic_content,
        min(session_number) AS session_number,
        count(*) AS session_event_cnt,
        count(*) FILTER (WHERE event_name = 'page_view') AS session_pageview_cnt,
        max(engaged) AS engaged
    FROM r
    GROUP BY ALL
)
SELECT
    m.session_key, m.user_key, m.client_id, m.user_id,
    DATE '1970-01-01' + CAST(floor(m.sid / 86400) AS INTEGER) AS session_start_date,
    strftime(make_timestamp(m.sid * 1000000), '%H:%M:%S') AS session_start_time,
    m.platform_channel, m.operating_system, m.traffic_source, m.traffic_medium, m.traffic_campaign,
    m.traffic_term, m.traffic_content,
    pg.landing_page_path, pg.second_page_path, pg.last_page_path,
    m.session_number,
    m.session_event_cnt,
    m.session_pageview_cnt,
    dur.d AS session_session_time,
    k.c1 AS session_calc_cnt,
    k.c2 AS session_purchase_cnt,
    k.c3 AS session_detail_btn_click_cnt,
    k.c4 AS session_detail_view_cnt,
    k.c5 AS session_counsel_cnt,
    CASE WHEN m.session_number = 1 THEN 'Y' ELSE 'N' END AS is_first_visit_session,
    CASE WHEN m.engaged = '1' THEN 'Y' ELSE 'N' END AS is_engaged_session,
    CASE WHEN m.user_id IS NOT NULL AND m.user_id <> '' THEN 'Y' ELSE 'N' END AS is_login_yn,
    CAST(today() AS DATE) AS "current_date"
FROM main m
LEFT JOIN pg
    ON m.session_key IS NOT DISTINCT FROM pg.session_key AND m.user_key IS NOT DISTINCT FROM pg.user_key
   AND m.client_id IS NOT DISTINCT FROM pg.client_id AND m.user_id IS NOT DISTINCT FROM pg.user_id
LEFT JOIN kpi k
    ON m.session_key IS NOT DISTINCT FROM k.session_key AND m.user_key IS NOT DISTINCT FROM k.user_key
   AND m.client_id IS NOT DISTINCT FROM k.client_id AND m.user_id IS NOT DISTINCT FROM k.user_id
LEFT JOIN dur ON m.session_key = dur.session_key
