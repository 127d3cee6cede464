-- One copy of each distinct row of the export.
SELECT DISTINCT * FROM web_events
