-- The twenty most-viewed stories of the last 30 days (exact counts).
WITH d AS (SELECT max(event_day) + 1 AS run_date FROM web_events),
c AS (
  SELECT list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS article_id, count(*) AS views_approx
  FROM web_events, d
  WHERE event_name = 'page_view' AND event_day BETWEEN d.run_date - 30 AND d.run_date - 1 AND list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value IS NOT NULL
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://stage')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://prod-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://rebrand-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'localhost')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'vercel')
    AND list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value IS NOT NULL
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY views_approx DESC, article_id) AS INTEGER) AS rank, article_id, views_approx
FROM c ORDER BY views_approx DESC, article_id LIMIT 20
