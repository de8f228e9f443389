-- Readers that each two sections share over the newest 30 days, counted exactly.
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
v AS (
  SELECT DISTINCT page_section AS s, user_pseudo_id AS u FROM flat
  WHERE event_name = 'page_view' AND full_url IS NOT NULL AND NOT regexp_matches(lower(full_url), 'https://stage|https://prod-|https://rebrand-|localhost|vercel') AND page_level = 'story' AND user_pseudo_id IS NOT NULL AND page_section IS NOT NULL
    AND event_day > (SELECT max(event_day) - 30 FROM web_events)
),
n AS (SELECT s, count(*) AS readers FROM v GROUP BY s)
SELECT a.s AS section_a, b.s AS section_b, a.readers AS readers_a, b.readers AS readers_b,
       (SELECT count(*) FROM v x JOIN v y ON x.u = y.u WHERE x.s = a.s AND y.s = b.s) AS readers_both
FROM n a JOIN n b ON a.s < b.s
