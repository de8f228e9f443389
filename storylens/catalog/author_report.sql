-- Per byline over 30 days: story views, readers, stories.
WITH d AS (SELECT max(event_day) + 1 AS run_date FROM web_events),
v AS (
  SELECT list_filter(event_params, lambda p: p.key = 'author')[1].value.string_value AS author, user_pseudo_id, list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS article_id
  FROM (SELECT event_day, user_pseudo_id, event_timestamp, event_params
  FROM web_events, d
  WHERE event_name = 'page_view' AND event_day BETWEEN d.run_date - 30 AND d.run_date - 1 AND list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value IS NOT NULL
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://stage')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://prod-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://rebrand-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'localhost')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'vercel')) x
  WHERE list_filter(event_params, lambda p: p.key = 'page_level')[1].value.string_value = 'story'
)
SELECT author, count(*) AS pageviews, count(DISTINCT user_pseudo_id) AS users,
       count(DISTINCT article_id) AS stories
FROM v GROUP BY author
