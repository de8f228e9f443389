-- Transitions between consecutive different stories within sessions, 30 days.
WITH d AS (SELECT max(event_day) + 1 AS run_date FROM web_events),
v AS (
  SELECT user_pseudo_id, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid, event_timestamp,
         list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS article_id
  FROM (SELECT event_day, user_pseudo_id, event_timestamp, event_params
  FROM web_events, d
  WHERE event_name = 'page_view' AND event_day BETWEEN d.run_date - 30 AND d.run_date - 1 AND list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value IS NOT NULL
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://stage')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://prod-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://rebrand-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'localhost')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'vercel')) x
),
o AS (
  SELECT user_pseudo_id, sid, article_id AS from_article,
         lead(article_id) OVER (PARTITION BY user_pseudo_id, sid ORDER BY event_timestamp, article_id) AS to_article
  FROM v WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL AND article_id IS NOT NULL
)
SELECT from_article, to_article, count(*) AS transitions,
       count(DISTINCT user_pseudo_id || ' ' || sid::VARCHAR) AS sessions
FROM o WHERE to_article IS NOT NULL AND to_article <> from_article
GROUP BY 1, 2
