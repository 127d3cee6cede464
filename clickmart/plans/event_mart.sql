-- Event mart: non-automatic events with keys, order within the session key and
-- the eighteen attribute columns.
WITH base AS (
    SELECT
        e.*,
        coalesce(CAST(list_filter(e.event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS s,
        list_filter(e.event_params, lambda x: x.key = 'page_title')[1].value.string_value AS page_title,
        list_filter(e.event_params, lambda x: x.key = 'page_location')[1].value.string_value AS page_location,
        list_filter(e.event_params, lambda x: x.key = 'ep_event_Label')[1].value.string_value AS event_label,
        list_filter(e.event_params, lambda x: x.key = 'ep_button_Text')[1].value.string_value AS event_button_text,
        list_filter(e.user_properties, lambda x: x.key = 'up_platform_Channel')[1].value.string_value AS platform_channel,
        list_filter(e.user_properties, lambda x: x.key = 'ep_tab_Status')[1].value.string_value AS tab_status,
        list_filter(e.user_properties, lambda x: x.key = 'ep_findprod_Age')[1].value.string_value AS findprod_age,
        list_filter(e.user_properties, lambda x: x.key = 'ep_findprod_Gender')[1].value.string_value AS findprod_gender,
        list_filter(e.user_properties, lambda x: x.key = 'ep_findprod_PersInfoYN')[1].value.string_value AS findprod_persInfo_yn,
        list_filter(e.user_properties, lambda x: x.key = 'ep_insu_CvrgCombine')[1].value.string_value AS insu_cvrg_combine,
        list_filter(e.user_properties, lambda x: x.key = 'ep_insu_GrtAmount')[1].value.string_value AS insu_grt_amount,
        list_filter(e.user_properties, lambda x: x.key = 'ep_insu_Period')[1].value.string_value AS insu_period,
        list_filter(e.user_properties, lambda x: x.key = 'ep_insu_PayPeriod')[1].value.string_value AS insu_pay_period,
        list_filter(e.user_properties, lambda x: x.key = 'ep_insu_SmokeYN')[1].value.string_value AS insu_smoke_yn,
        list_filter(e.user_properties, lambda x: x.key = 'ep_insu_HealthCustDscnt')[1].value.string_value AS insu_health_cust_dscnt,
        list_filter(e.user_properties, lambda x: x.key = 'ep_insu_MaturityAmount')[1].value.string_value AS insu_maturity_amount,
        list_filter(e.user_properties, lambda x: x.key = 'ep_insu_DiscountApply')[1].value.string_value AS insu_discnt_apply,
        list_filter(e.user_properties, lambda x: x.key = 'ep_insu_prodType')[1].value.string_value AS insu_prod_type
    FROM web_events e
    WHERE e.event_name IS NOT NULL
      AND e.event_name NOT IN (SELECT event_name FROM auto_event_names)
),
keyed AS (
    SELECT
        *,
        user_pseudo_id || s AS session_key,
        user_pseudo_id || coalesce(user_id, '') AS user_key
    FROM base
)
SELECT
    event_name || user_pseudo_id || s || CAST(event_timestamp AS VARCHAR) AS event_key,
    user_key,
    session_key,
    event_name,
    event_timestamp,
    split_part(event_name, '/', 1) AS event_name_1depth,
    CAST(row_number() OVER (
        PARTITION BY session_key
        ORDER BY event_timestamp NULLS FIRST,
                 event_name NULLS FIRST,
                 user_key NULLS FIRST,
                 page_title NULLS FIRST,
                 page_location NULLS FIRST,
                 event_label NULLS FIRST,
                 event_button_text NULLS FIRST,
                 platform_channel NULLS FIRST,
                 tab_status NULLS FIRST,
                 findprod_age NULLS FIRST,
                 findprod_gender NULLS FIRST,
                 findprod_persInfo_yn NULLS FIRST,
                 insu_cvrg_combine NULLS FIRST,
                 insu_grt_amount NULLS FIRST,
                 insu_period NULLS FIRST,
                 insu_pay_period NULLS FIRST,
                 insu_smoke_yn NULLS FIRST,
                 insu_health_cust_dscnt NULLS FIRST,
                 insu_maturity_amount NULLS FIRST,
                 insu_discnt_apply NULLS FIRST,
                 insu_prod_type NULLS FIRST
    ) AS BIGINT) AS event_order,
    page_title, page_location, event_label, event_button_text, platform_channel, tab_status,
    findprod_age, findprod_gender, findprod_persInfo_yn, insu_cvrg_combine, insu_grt_amount,
    insu_period, insu_pay_period, insu_smoke_yn, insu_health_cust_dscnt, insu_maturity_amount,
    insu_discnt_apply, insu_prod_type,
    CAST(today() AS DATE) AS "current_date"
FROM keyed
