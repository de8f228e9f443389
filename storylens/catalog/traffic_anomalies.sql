-- Hours whose story views are over five median deviations from the same hour of up to eight earlier weeks.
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
  SELECT page_section, timezone('America/Chicago', make_timestamptz(t)) AS clock FROM flat WHERE event_name = 'page_view' AND full_url IS NOT NULL AND NOT regexp_matches(lower(full_url), 'https://stage|https://prod-|https://rebrand-|localhost|vercel') AND page_level = 'story'
),
counts AS (SELECT page_section, CAST(clock AS DATE) AS d, CAST(hour(clock) AS INT) AS h, count(*) AS n FROM v GROUP BY ALL),
dates AS (SELECT DISTINCT d FROM counts),
grid AS (
  SELECT s.page_section, dates.d, s.h, coalesce(n, 0) AS n
  FROM (SELECT DISTINCT page_section, h FROM counts) s CROSS JOIN dates
  LEFT JOIN counts c ON c.page_section IS NOT DISTINCT FROM s.page_section AND c.h = s.h AND c.d = dates.d
),
compared AS (
  SELECT a.page_section, a.d, a.h, a.n, list(b.n) AS earlier, median(b.n) AS usual
  FROM grid a JOIN grid b ON a.page_section IS NOT DISTINCT FROM b.page_section AND a.h = b.h AND a.d - b.d IN (7, 14, 21, 28, 35, 42, 49, 56)
  GROUP BY a.page_section, a.d, a.h, a.n HAVING count(*) >= 4
),
spread AS (SELECT page_section, d, h, n, usual, list_median(list_transform(earlier, lambda x: abs(x - usual))) AS spread FROM compared)
SELECT page_section, d AS local_date, h AS hour, n AS views, CAST(usual AS DOUBLE) AS usual, CAST(spread AS DOUBLE) AS spread
FROM spread
WHERE abs(n - usual) > 5 * greatest(spread, 1) AND NOT (d = DATE '2026-03-08' AND h = 2)
