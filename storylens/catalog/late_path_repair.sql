-- Purchase paths of loaded days whose article view arrived on a later export day.
WITH pur AS (
  SELECT user_pseudo_id, event_day AS pday, event_timestamp AS t_p,
         strftime(try_strptime(event_date, '%Y%m%d'), '%Y-%m-%d') AS purchase_date
  FROM web_events
  WHERE event_name = 'purchase_complete' AND strftime(event_day, '%Y-%m-%d') IN (SELECT purchase_date FROM path_loads)
),
v AS (
  SELECT user_pseudo_id, event_day AS vday, event_timestamp AS t_v,
         list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS article_id,
         list_filter(event_params, lambda p: p.key = 'dti_id')[1].value.int_value AS dti_id,
         list_filter(event_params, lambda p: p.key = 'page_section')[1].value.string_value AS section,
         list_filter(event_params, lambda p: p.key = 'page_level')[1].value.string_value AS page_level
  FROM web_events WHERE event_name = 'page_view'
)
SELECT vday AS arrival_day, purchase_date, (t_v - t_p) // 86400000000 AS days_before_purchase,
       CAST(article_id AS VARCHAR) AS article_id, section, page_level, user_pseudo_id AS user_id
FROM pur JOIN v USING (user_pseudo_id)
WHERE vday > pday AND t_v >= t_p - 2592000000000 AND t_v < t_p AND dti_id IS NULL AND article_id IS NOT NULL
