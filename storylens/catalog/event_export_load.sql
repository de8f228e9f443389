-- Valid rows of the event export, unchanged.
SELECT * FROM web_events
WHERE event_day IS NOT NULL AND event_timestamp IS NOT NULL AND event_name IS NOT NULL
  AND event_date IS NOT DISTINCT FROM strftime(event_day, '%Y%m%d')
