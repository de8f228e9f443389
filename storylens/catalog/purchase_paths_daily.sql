-- Yesterday's purchases (run date = the day after the newest export day),
-- each paired with every earlier non-subscriber article view of the same
-- browser within 30 x 24 hours and within the 30 export days before the run date.
WITH d AS (SELECT max(event_day) + 1 AS run_date FROM web_events),
pur AS (
  SELECT user_pseudo_id, event_timestamp AS t_p,
         strftime(try_strptime(event_date, '%Y%m%d'), '%Y-%m-%d') AS purchase_date
  FROM web_events, d
  WHERE event_name = 'purchase_complete' AND event_day = d.run_date - 1 AND user_pseudo_id IS NOT NULL
),
v AS (
  SELECT user_pseudo_id, event_timestamp AS t_v,
         list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS article_id,
         list_filter(event_params, lambda p: p.key = 'dti_id')[1].value.int_value AS dti_id,
         list_filter(event_params, lambda p: p.key = 'page_section')[1].value.string_value AS section,
         list_filter(event_params, lambda p: p.key = 'page_level')[1].value.string_value AS page_level
  FROM web_events, d
  WHERE event_name = 'page_view' AND event_day BETWEEN d.run_date - 30 AND d.run_date - 1
    AND user_pseudo_id IS NOT NULL
)
SELECT pur.purchase_date,
       (v.t_v - pur.t_p) // 86400000000 AS days_before_purchase,
       CAST(v.article_id AS VARCHAR) AS article_id,
       v.section, v.page_level,
       pur.user_pseudo_id AS user_id
FROM pur JOIN v
  ON v.user_pseudo_id = pur.user_pseudo_id
 AND v.t_v >= pur.t_p - 2592000000000 AND v.t_v < pur.t_p
WHERE v.dti_id IS NULL AND v.article_id IS NOT NULL
