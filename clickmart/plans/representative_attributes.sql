-- The smallest non-NULL value of each descriptive column per session key.
SELECT
    user_pseudo_id || coalesce(CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR), '') AS session_key,
    min(platform) AS platform,
    min(device.operating_system) AS operating_system,
    min(session_traffic_source_last_click.manual_campaign.source) AS traffic_source,
    min(session_traffic_source_last_click.manual_campaign.medium) AS traffic_medium,
    min(session_traffic_source_last_click.manual_campaign.campaign_name) AS traffic_campaign,
    min(list_filter(event_params, lambda x: x.key = 'ga_session_number')[1].value.int_value) AS session_number
FROM web_events GROUP BY 1
