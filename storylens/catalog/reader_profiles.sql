-- One row per browser: activity, reading, favourite section, login and purchases.
WITH flat AS (
  SELECT user_pseudo_id, event_name, event_day,
         list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value AS full_url,
         list_filter(event_params, lambda p: p.key = 'page_level')[1].value.string_value AS page_level,
         replace(list_filter(event_params, lambda p: p.key = 'page_section')[1].value.string_value, 'channel=', '') AS section,
         list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS article_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'dti_id')[1].value.int_value AS dti_id
  FROM web_events WHERE user_pseudo_id IS NOT NULL
),
v AS (SELECT * FROM flat WHERE event_name = 'page_view' AND full_url IS NOT NULL AND NOT regexp_matches(lower(full_url), 'https://stage|https://prod-|https://rebrand-|localhost|vercel')),
sections AS (
  SELECT user_pseudo_id, section, row_number() OVER (PARTITION BY user_pseudo_id ORDER BY count(*) DESC, section) AS place
  FROM v WHERE page_level = 'story' AND section IS NOT NULL GROUP BY user_pseudo_id, section
),
reading AS (SELECT user_pseudo_id, count(*) AS pageviews, count(DISTINCT article_id) AS stories FROM v GROUP BY user_pseudo_id),
activity AS (
  SELECT user_pseudo_id, min(event_day) AS first_day, max(event_day) AS last_day, count(DISTINCT event_day) AS active_days,
         count(DISTINCT sid) AS sessions, count(dti_id) > 0 AS logged_in, count(*) FILTER (event_name = 'purchase_complete') AS purchases
  FROM flat GROUP BY user_pseudo_id
)
SELECT a.*, coalesce(pageviews, 0) AS pageviews, coalesce(stories, 0) AS stories, s.section AS top_section
FROM activity a LEFT JOIN reading r USING (user_pseudo_id)
LEFT JOIN sections s ON s.user_pseudo_id = a.user_pseudo_id AND s.place = 1
