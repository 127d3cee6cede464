-- Events of any type whose first page_title parameter matches the funnel pattern.
WITH t AS (SELECT event_timestamp, user_pseudo_id, event_name, list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value AS page_title FROM web_events)
SELECT * FROM t
WHERE page_title LIKE (SELECT page_title_like FROM kpi_rules WHERE rule_kind = 'funnel') ESCAPE '\'
