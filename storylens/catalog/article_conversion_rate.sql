-- Per article_id: non-subscriber readers over 30 days and those buying within 30 days after a read.
WITH d AS (SELECT max(event_day) + 1 AS run_date FROM web_events),
r AS (
  SELECT DISTINCT list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS article_id, user_pseudo_id AS u, event_timestamp AS v
  FROM web_events, d
  WHERE event_name = 'page_view' AND event_day BETWEEN d.run_date - 30 AND d.run_date - 1 AND user_pseudo_id IS NOT NULL AND list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value IS NOT NULL
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://stage')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://prod-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://rebrand-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'localhost')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'vercel')
    AND list_filter(event_params, lambda p: p.key = 'dti_id')[1].value.int_value IS NULL AND list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value IS NOT NULL
),
b AS (
  SELECT DISTINCT user_pseudo_id AS u, event_timestamp AS t FROM web_events, d
  WHERE event_name = 'purchase_complete' AND user_pseudo_id IS NOT NULL AND event_day <= d.run_date - 1
),
readers AS (SELECT article_id, count(DISTINCT u) AS readers FROM r GROUP BY article_id),
buyers AS (
  SELECT article_id, count(DISTINCT r.u) AS buyers FROM r JOIN b ON b.u = r.u AND b.t > r.v AND b.t <= r.v + 2592000000000
  GROUP BY article_id
)
SELECT readers.article_id, readers.readers, coalesce(buyers.buyers, 0) AS buyers,
       coalesce(buyers.buyers, 0) / readers.readers AS rate
FROM readers LEFT JOIN buyers ON buyers.article_id IS NOT DISTINCT FROM readers.article_id
