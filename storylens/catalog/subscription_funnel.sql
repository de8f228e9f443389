-- Per week of first story read: readers, those who then saw a subscribe page, those who then bought.
WITH flat AS (
  SELECT user_pseudo_id, event_name, event_day, event_timestamp AS t,
         list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value AS full_url,
         list_filter(event_params, lambda p: p.key = 'page_level')[1].value.string_value AS page_level,
         list_filter(event_params, lambda p: p.key = 'dti_id')[1].value.int_value AS dti_id
  FROM web_events WHERE user_pseudo_id IS NOT NULL
),
v AS (SELECT * FROM flat WHERE event_name = 'page_view' AND dti_id IS NULL AND full_url IS NOT NULL AND NOT regexp_matches(lower(full_url), 'https://stage|https://prod-|https://rebrand-|localhost|vercel')),
first AS (SELECT user_pseudo_id, min(t) AS t1 FROM v WHERE page_level = 'story' GROUP BY user_pseudo_id),
cohort AS (SELECT f.user_pseudo_id, t1, min(event_day) AS day FROM first f JOIN v ON v.user_pseudo_id = f.user_pseudo_id AND v.t = t1 AND page_level = 'story' GROUP BY ALL),
second AS (SELECT c.*, (SELECT min(t) FROM v WHERE v.user_pseudo_id = c.user_pseudo_id AND page_level = 'subscribe' AND t > t1) AS t2 FROM cohort c),
third AS (SELECT s.*, (SELECT min(t) FROM flat p WHERE p.user_pseudo_id = s.user_pseudo_id AND event_name = 'purchase_complete' AND t > t2) AS t3 FROM second s)
SELECT CAST(date_trunc('week', day) AS DATE) AS cohort_week, count(*) AS readers, count(t2) AS offered, count(t3) AS buyers, count(t3) / count(*) AS rate
FROM third GROUP BY cohort_week
