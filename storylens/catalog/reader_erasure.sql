WITH gone AS (
  SELECT user_pseudo_id AS id FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1
  HAVING max(event_day) < (SELECT max(event_day) FROM web_events) - INTERVAL 60 DAY
),
ids AS (
  SELECT 'web_events' AS table_name, user_pseudo_id AS id FROM web_events
  UNION ALL SELECT 'path_loads', user_id FROM path_loads
  UNION ALL SELECT 'enriched_loads', user_id FROM enriched_loads
),
names AS (SELECT unnest(['web_events', 'path_loads', 'enriched_loads']) AS table_name)
SELECT table_name, count(ids.table_name) AS rows_before, count(gone.id) AS rows_erased, count(DISTINCT gone.id) AS readers_erased
FROM names LEFT JOIN ids USING (table_name) LEFT JOIN gone USING (id)
GROUP BY table_name
