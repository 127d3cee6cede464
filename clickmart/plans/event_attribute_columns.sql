-- Profile attributes of both bags as columns, one row per event.
SELECT
    event_timestamp, user_pseudo_id, event_name,
    list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value AS page_title,
    list_filter(event_params, lambda x: x.key = 'page_location')[1].value.string_value AS page_location,
    list_filter(event_params, lambda x: x.key = 'ep_event_Label')[1].value.string_value AS event_label,
    list_filter(event_params, lambda x: x.key = 'ep_button_Text')[1].value.string_value AS event_button_text,
    list_filter(user_properties, lambda x: x.key = 'up_platform_Channel')[1].value.string_value AS platform_channel,
    list_filter(user_properties, lambda x: x.key = 'up_age')[1].value.string_value AS age,
    list_filter(user_properties, lambda x: x.key = 'up_gender')[1].value.string_value AS gender,
    list_filter(user_properties, lambda x: x.key = 'up_mid')[1].value.string_value AS mid,
    list_filter(user_properties, lambda x: x.key = 'ep_insu_prodType')[1].value.string_value AS insu_prod_type
FROM web_events
