-- Distinct readers per section for every pair of days, counted range by range.
WITH flat AS (
  SELECT user_pseudo_id, event_name, event_day, event_timestamp AS t,
         list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value AS full_url,
         list_filter(event_params, lambda p: p.key = 'page_level')[1].value.string_value AS page_level,
         replace(list_filter(event_params, lambda p: p.key = 'page_section')[1].value.string_value, 'channel=', '') AS page_section,
         list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS article_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
         list_filter(event_params, lambda p: p.key = 'dti_id')[1].value.int_value AS dti_id
  FROM web_events
),
v AS (SELECT DISTINCT page_section, event_day, user_pseudo_id FROM flat WHERE event_name = 'page_view' AND full_url IS NOT NULL AND NOT regexp_matches(lower(full_url), 'https://stage|https://prod-|https://rebrand-|localhost|vercel') AND page_level = 'story' AND user_pseudo_id IS NOT NULL),
days AS (SELECT DISTINCT event_day AS day FROM v)
SELECT page_section, f.day AS from_day, t.day AS to_day, count(DISTINCT user_pseudo_id) AS readers
FROM days f JOIN days t ON f.day <= t.day JOIN v ON v.event_day BETWEEN f.day AND t.day
GROUP BY page_section, f.day, t.day
