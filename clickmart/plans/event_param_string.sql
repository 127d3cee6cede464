-- String slot of the first 'page_title' entry of every event's parameters.
SELECT event_timestamp, user_pseudo_id, event_name, list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value AS value
FROM web_events
