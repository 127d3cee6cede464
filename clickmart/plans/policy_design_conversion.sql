-- Sessions per product and chosen design value, and those with a sign-up at or after the choice.
WITH rules AS (SELECT * FROM kpi_rules WHERE rule_kind = 'kpi'),
e AS (
    SELECT *, list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value AS t,
        user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key
    FROM web_events WHERE user_pseudo_id IS NOT NULL
),
signups AS (
    SELECT session_key, max(event_timestamp) AS at FROM e
    WHERE coalesce((SELECT (event_name_like IS NULL OR e.event_name LIKE event_name_like ESCAPE '\')
              AND (page_title_like IS NULL OR e.t LIKE page_title_like ESCAPE '\')
              AND (NOT page_view_only OR e.event_name = 'page_view') FROM rules WHERE rule_name = 'purchase'), false)
    GROUP BY session_key
),
choices AS (
    SELECT session_key, event_timestamp, nullif(regexp_replace(string_split(t, '>')[2], '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS insurance_name,
        unnest([
            {'attribute': 'insu_cvrg_combine', 'value': list_filter(user_properties, lambda x: x.key = 'ep_insu_CvrgCombine')[1].value.string_value},
            {'attribute': 'insu_grt_amount', 'value': list_filter(user_properties, lambda x: x.key = 'ep_insu_GrtAmount')[1].value.string_value},
            {'attribute': 'insu_period', 'value': list_filter(user_properties, lambda x: x.key = 'ep_insu_Period')[1].value.string_value},
            {'attribute': 'insu_pay_period', 'value': list_filter(user_properties, lambda x: x.key = 'ep_insu_PayPeriod')[1].value.string_value},
            {'attribute': 'insu_smoke_yn', 'value': list_filter(user_properties, lambda x: x.key = 'ep_insu_SmokeYN')[1].value.string_value},
            {'attribute': 'insu_health_cust_dscnt', 'value': list_filter(user_properties, lambda x: x.key = 'ep_insu_HealthCustDscnt')[1].value.string_value},
            {'attribute': 'insu_maturity_amount', 'value': list_filter(user_properties, lambda x: x.key = 'ep_insu_MaturityAmount')[1].value.string_value},
            {'attribute': 'insu_discnt_apply', 'value': list_filter(user_properties, lambda x: x.key = 'ep_insu_DiscountApply')[1].value.string_value},
            {'attribute': 'insu_prod_type', 'value': list_filter(user_properties, lambda x: x.key = 'ep_insu_prodType')[1].value.string_value}
        ]) AS v
    FROM e
),
firsts AS (
    SELECT insurance_name, v.attribute AS attribute, v.value AS value, session_key, min(event_timestamp) AS chosen
    FROM choices WHERE v.value IS NOT NULL GROUP BY ALL
)
SELECT insurance_name, attribute, value, count(*) AS sessions,
       count(*) FILTER (WHERE signups.at >= chosen) AS signup_sessions,
       count(*) FILTER (WHERE signups.at >= chosen) / count(*) AS signup_rate
FROM firsts LEFT JOIN signups USING (session_key)
GROUP BY insurance_name, attribute, value
