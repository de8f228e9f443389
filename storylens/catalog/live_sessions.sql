-- Sessions with their time span, production page views and latest story, closed after half an hour of silence.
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
s AS (SELECT *, event_name = 'page_view' AND full_url IS NOT NULL AND NOT regexp_matches(lower(full_url), 'https://stage|https://prod-|https://rebrand-|localhost|vercel') AS viewed FROM flat WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL),
last AS (
  SELECT user_pseudo_id, ga_session_id, article_id,
         row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY t DESC, article_id) AS place
  FROM s WHERE viewed AND article_id IS NOT NULL
)
SELECT s.user_pseudo_id, s.ga_session_id, min(t) AS first_us, max(t) AS last_us, count(*) FILTER (viewed) AS pageviews,
       any_value(l.article_id) AS last_article, max(t) + 1800000000 <= (SELECT max(event_timestamp) FROM web_events) AS closed
FROM s LEFT JOIN last l ON l.place = 1 AND l.user_pseudo_id = s.user_pseudo_id AND l.ga_session_id = s.ga_session_id
GROUP BY s.user_pseudo_id, s.ga_session_id
