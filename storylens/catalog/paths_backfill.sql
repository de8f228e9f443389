-- Purchase paths of every export day that has no loaded paths yet.
WITH todo AS (
  SELECT DISTINCT event_day AS day FROM web_events
  WHERE event_day NOT IN (SELECT TRY_CAST(purchase_date AS DATE) FROM path_loads
                          WHERE strftime(TRY_CAST(purchase_date AS DATE), '%Y-%m-%d') = purchase_date)
),
pur AS (
  SELECT user_pseudo_id, event_day AS pday, event_timestamp AS t_p,
         strftime(try_strptime(event_date, '%Y%m%d'), '%Y-%m-%d') AS purchase_date
  FROM web_events
  WHERE event_name = 'purchase_complete' AND user_pseudo_id IS NOT NULL
    AND event_day IN (SELECT day FROM todo)
),
v AS (
  SELECT user_pseudo_id, event_day AS vday, event_timestamp AS t_v,
         list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS article_id,
         list_filter(event_params, lambda p: p.key = 'dti_id')[1].value.int_value AS dti_id,
         list_filter(event_params, lambda p: p.key = 'page_section')[1].value.string_value AS section,
         list_filter(event_params, lambda p: p.key = 'page_level')[1].value.string_value AS page_level
  FROM web_events
  WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL
)
SELECT pur.purchase_date,
       (v.t_v - pur.t_p) // 86400000000 AS days_before_purchase,
       CAST(v.article_id AS VARCHAR) AS article_id,
       v.section, v.page_level,
       pur.user_pseudo_id AS user_id
FROM pur JOIN v
  ON v.user_pseudo_id = pur.user_pseudo_id
 AND v.vday BETWEEN pur.pday - 29 AND pur.pday
 AND v.t_v >= pur.t_p - 2592000000000 AND v.t_v < pur.t_p
WHERE v.dti_id IS NULL AND v.article_id IS NOT NULL
