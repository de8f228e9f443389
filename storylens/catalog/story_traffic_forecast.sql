-- Next seven days per story: smoothed level of the last 14 days times the factor that served the last four weeks best.
WITH d AS (SELECT max(event_day) + 1 AS run_date FROM web_events),
dv AS (
  SELECT list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS article_id, event_day, count(*) AS views
  FROM web_events, d
  WHERE event_name = 'page_view' AND event_day BETWEEN d.run_date - 42 AND d.run_date - 1 AND list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value IS NOT NULL
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://stage')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://prod-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://rebrand-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'localhost')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'vercel')
    AND list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value IS NOT NULL
  GROUP BY ALL
),
lvl AS (
  SELECT article_id, w,
         sum(views * pow(0.5, age)) FILTER (WHERE age BETWEEN 0 AND 13) / (SELECT sum(pow(0.5, i)) FROM range(14) t(i)) AS level,
         coalesce(sum(views) FILTER (WHERE age BETWEEN -7 AND -1), 0) AS actual
  FROM (SELECT dv.*, w, (d.run_date - CAST(7 * w AS INTEGER) - 1) - event_day AS age FROM dv, d, range(5) t(w))
  GROUP BY article_id, w
),
errors AS (
  SELECT i / 20.0 AS factor, sum(abs(actual - level * 7 * i / 20.0)) AS error
  FROM lvl, range(41) t(i) WHERE w > 0 AND level > 0 GROUP BY i
),
best AS (SELECT factor FROM errors ORDER BY round(error, 6), factor LIMIT 1)
SELECT article_id, CAST(d.run_date + CAST(h AS INTEGER) AS DATE) AS forecast_date,
       CAST(level * coalesce((SELECT factor FROM best), 1.0) AS DOUBLE) AS forecast_views
FROM lvl, d, range(7) t(h) WHERE w = 0 AND level > 0
