-- Per purchase day: purchases, buyers, repeat buyers, anonymous purchases.
WITH b AS (
  SELECT event_day, user_pseudo_id, count(*) AS n FROM web_events
  WHERE event_name = 'purchase_complete' GROUP BY ALL
)
SELECT event_day, CAST(sum(n) AS BIGINT) AS purchases,
       count(*) FILTER (WHERE user_pseudo_id IS NOT NULL) AS buyers,
       count(*) FILTER (WHERE user_pseudo_id IS NOT NULL AND n >= 2) AS repeat_buyers,
       CAST(coalesce(sum(n) FILTER (WHERE user_pseudo_id IS NULL), 0) AS BIGINT) AS anonymous
FROM b GROUP BY event_day
