-- Per day and marker: page views on non-production or URL-less pages, and readers.
WITH v AS (
  SELECT event_day, user_pseudo_id, lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value) AS u
  FROM web_events WHERE event_name = 'page_view'
),
m AS (
  SELECT event_day, user_pseudo_id, 'missing' AS marker FROM v WHERE u IS NULL
  UNION ALL SELECT event_day, user_pseudo_id, 'https://stage' FROM v WHERE contains(u, 'https://stage')
  UNION ALL SELECT event_day, user_pseudo_id, 'https://prod-' FROM v WHERE contains(u, 'https://prod-')
  UNION ALL SELECT event_day, user_pseudo_id, 'https://rebrand-' FROM v WHERE contains(u, 'https://rebrand-')
  UNION ALL SELECT event_day, user_pseudo_id, 'localhost' FROM v WHERE contains(u, 'localhost')
  UNION ALL SELECT event_day, user_pseudo_id, 'vercel' FROM v WHERE contains(u, 'vercel')
)
SELECT event_day, marker, count(*) AS views, count(DISTINCT user_pseudo_id) AS users
FROM m GROUP BY event_day, marker
