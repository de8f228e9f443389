-- Per day: story page views lacking a usable article id, by defect.
WITH v AS (
  SELECT event_day,
         list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS a,
         list_filter(event_params, lambda p: p.key = 'article_id')[1].value.string_value AS t,
         len(list_filter(event_params, lambda q: q.key = 'article_id')) AS n
  FROM web_events
  WHERE event_name = 'page_view' AND list_filter(event_params, lambda p: p.key = 'page_level')[1].value.string_value = 'story'
)
SELECT event_day,
       count(*) FILTER (WHERE a IS NULL) AS missing_id,
       count(*) FILTER (WHERE a < 0) AS negative_id,
       count(*) FILTER (WHERE a IS NULL AND t IS NOT NULL) AS text_id,
       count(*) FILTER (WHERE n > 1) AS repeated_id
FROM v GROUP BY event_day
