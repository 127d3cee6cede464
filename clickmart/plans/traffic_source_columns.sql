-- Device OS, first-touch acquisition and last-click campaign of every event.
SELECT
    event_timestamp, user_pseudo_id,
    device.operating_system AS operating_system,
    traffic_source.source AS first_source,
    traffic_source.medium AS first_medium,
    traffic_source.name AS first_campaign,
    session_traffic_source_last_click.manual_campaign.source AS session_source,
    session_traffic_source_last_click.manual_campaign.medium AS session_medium,
    session_traffic_source_last_click.manual_campaign.campaign_name AS session_campaign,
    session_traffic_source_last_click.manual_campaign.content AS session_content,
    session_traffic_source_last_click.manual_campaign.term AS session_term
FROM web_events
