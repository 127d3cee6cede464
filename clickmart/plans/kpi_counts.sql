-- Rows meeting each KPI rule of kpi_rules, per session key.
WITH r AS (SELECT user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key, event_name, list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value AS page_title FROM web_events),
rules AS (
    SELECT rule_name, event_name_like AS en, page_title_like AS pt, page_view_only AS pv
    FROM kpi_rules WHERE rule_kind = 'kpi'
),
hits AS (
    SELECT r.session_key, k.rule_name,
        coalesce((k.en IS NULL OR r.event_name LIKE k.en ESCAPE '\')
             AND (k.pt IS NULL OR r.page_title LIKE k.pt ESCAPE '\')
             AND (NOT k.pv OR r.event_name = 'page_view'), false) AS hit
    FROM r CROSS JOIN rules k
)
SELECT
    session_key,
    count(*) FILTER (WHERE hit AND rule_name = 'calculator') AS calc_cnt,
    count(*) FILTER (WHERE hit AND rule_name = 'purchase') AS purchase_cnt,
    count(*) FILTER (WHERE hit AND rule_name = 'detail_click') AS detail_btn_click_cnt,
    count(*) FILTER (WHERE hit AND rule_name = 'detail_view') AS detail_view_cnt,
    count(*) FILTER (WHERE hit AND rule_name = 'counsel') AS counsel_cnt
FROM hits GROUP BY session_key
