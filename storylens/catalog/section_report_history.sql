-- Rolling 30-day story traffic per section for every run date of the export.
WITH b AS (SELECT min(event_day) + 1 AS lo, max(event_day) + 1 AS hi FROM web_events),
runs AS (SELECT CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS DATE) AS run_date FROM b),
flat AS (
  SELECT event_day, user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value AS full_url,
         list_filter(event_params, lambda p: p.key = 'page_level')[1].value.string_value AS page_level,
         replace(list_filter(event_params, lambda p: p.key = 'page_section')[1].value.string_value, 'channel=', '') AS page_section,
         list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS article_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid
  FROM web_events WHERE event_name = 'page_view'
),
v AS (SELECT * FROM flat WHERE page_level = 'story' AND full_url IS NOT NULL AND NOT regexp_matches(lower(full_url), 'https://stage|https://prod-|https://rebrand-|localhost|vercel'))
SELECT run_date, page_section, count(*) AS pageviews,
       count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND sid IS NOT NULL THEN user_pseudo_id || ' ' || sid::VARCHAR END) AS sessions,
       count(DISTINCT user_pseudo_id) AS users, count(DISTINCT article_id) AS stories
FROM runs JOIN v ON event_day BETWEEN run_date - 30 AND run_date - 1
GROUP BY run_date, page_section
