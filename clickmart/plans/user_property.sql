-- String slot of the first 'up_mid' user property of every event.
SELECT event_timestamp, user_pseudo_id, event_name, list_filter(user_properties, lambda x: x.key = 'up_mid')[1].value.string_value AS value
FROM web_events
