-- Readers and views beyond 1 to 20 free stories a month.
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
  SELECT CAST(date_trunc('month', event_day) AS DATE) AS month, user_pseudo_id AS u, article_id AS a, t FROM flat
  WHERE event_name = 'page_view' AND full_url IS NOT NULL AND NOT regexp_matches(lower(full_url), 'https://stage|https://prod-|https://rebrand-|localhost|vercel') AND user_pseudo_id IS NOT NULL AND dti_id IS NULL AND page_level = 'story' AND article_id >= 0
),
stories AS (SELECT month, u, a, row_number() OVER (PARTITION BY month, u ORDER BY min(t), a) AS number FROM v GROUP BY month, u, a)
SELECT month, CAST(n AS INT) AS free_stories, count(DISTINCT u) AS readers, count(DISTINCT CASE WHEN number > n THEN u END) AS readers_stopped,
       count(*) AS views, count(*) FILTER (number > n) AS views_stopped
FROM v JOIN stories USING (month, u, a) CROSS JOIN range(1, 21) r(n)
GROUP BY month, n
