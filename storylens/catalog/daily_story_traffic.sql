-- Per day and story: production page views, sessions, readers.
WITH v AS (
  SELECT event_day, user_pseudo_id, list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS article_id, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid
  FROM web_events WHERE event_name = 'page_view' AND list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value IS NOT NULL
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://stage')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://prod-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://rebrand-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'localhost')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'vercel')
)
SELECT event_day, article_id, count(*) AS pageviews, count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND sid IS NOT NULL THEN user_pseudo_id || ' ' || sid::VARCHAR END) AS sessions,
       count(DISTINCT user_pseudo_id) AS users
FROM v GROUP BY event_day, article_id
