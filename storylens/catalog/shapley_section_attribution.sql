-- Shapley credit per section: each buyer-day splits one conversion over its distinct sections.
WITH d AS (SELECT max(event_day) + 1 AS run_date FROM web_events),
nb AS (
  SELECT DISTINCT user_pseudo_id FROM web_events, d
  WHERE event_day BETWEEN d.run_date - 30 AND d.run_date - 1 AND event_name = 'purchase_complete' AND user_pseudo_id IS NOT NULL
),
reads AS (
  SELECT user_pseudo_id, CAST(list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS VARCHAR) AS article_id,
         replace(list_filter(event_params, lambda p: p.key = 'page_section')[1].value.string_value, 'channel=', '') AS section
  FROM web_events, d
  WHERE event_day BETWEEN d.run_date - 30 AND d.run_date - 1 AND event_name = 'page_view' AND user_pseudo_id IS NOT NULL AND list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value IS NOT NULL
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://stage')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://prod-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://rebrand-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'localhost')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'vercel')
    AND list_filter(event_params, lambda p: p.key = 'dti_id')[1].value.int_value IS NULL
    AND user_pseudo_id NOT IN (SELECT user_pseudo_id FROM nb)
),
bp AS (
  SELECT * FROM path_loads, d
  WHERE TRY_CAST(purchase_date AS DATE) BETWEEN d.run_date - 30 AND d.run_date - 1
    AND strftime(TRY_CAST(purchase_date AS DATE), '%Y-%m-%d') = purchase_date
    AND regexp_full_match(article_id, '[0-9]+')
),
s AS (SELECT DISTINCT purchase_date, user_id, replace(section, 'channel=', '') AS section FROM bp),
k AS (SELECT purchase_date, user_id, count(*) AS k FROM s GROUP BY ALL),
sh AS (SELECT section, sum(1.0 / k) AS credit, count(*) AS buyer_paths
       FROM s JOIN k USING (purchase_date, user_id) GROUP BY section),
rd AS (SELECT section, count(DISTINCT user_pseudo_id) AS other_readers FROM reads GROUP BY section)
SELECT coalesce(sh.section, rd.section) AS page_section,
       coalesce(sh.credit, 0.0) AS credit,
       coalesce(sh.buyer_paths, 0) AS buyer_paths,
       coalesce(rd.other_readers, 0) AS other_readers
FROM sh FULL OUTER JOIN rd ON sh.section IS NOT DISTINCT FROM rd.section
