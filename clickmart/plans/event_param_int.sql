-- Integer slot of the first 'ga_session_id' entry of every event's parameters.
SELECT event_timestamp, user_pseudo_id, event_name, list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS value
FROM web_events
