-- Views, readers and credited purchases per campaign link; the last link of the 30 days before a purchase gets it.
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
parts AS (
  SELECT user_pseudo_id AS u, t, string_split(substr(split_part(full_url, '#', 1), nullif(strpos(split_part(full_url, '#', 1), '?'), 0) + 1), '&') AS q
  FROM flat WHERE event_name = 'page_view' AND full_url IS NOT NULL AND NOT regexp_matches(lower(full_url), 'https://stage|https://prod-|https://rebrand-|localhost|vercel') AND user_pseudo_id IS NOT NULL
),
tags AS (
  SELECT u, t,
         nullif(substr(list_filter(q, lambda x: split_part(x, '=', 1) = 'utm_source')[1], 12), '') AS utm_source,
         nullif(substr(list_filter(q, lambda x: split_part(x, '=', 1) = 'utm_medium')[1], 12), '') AS utm_medium,
         nullif(substr(list_filter(q, lambda x: split_part(x, '=', 1) = 'utm_campaign')[1], 14), '') AS utm_campaign
  FROM parts
),
touches AS (SELECT * FROM tags WHERE utm_source IS NOT NULL),
bought AS (SELECT row_number() OVER () AS id, user_pseudo_id AS u, t FROM flat WHERE event_name = 'purchase_complete'),
credited AS (
  SELECT b.id, x.utm_source, x.utm_medium, x.utm_campaign,
         row_number() OVER (PARTITION BY b.id ORDER BY x.t DESC, utm_source NULLS LAST, utm_medium NULLS LAST, utm_campaign NULLS LAST) AS place
  FROM bought b LEFT JOIN touches x ON x.u = b.u AND x.t < b.t AND x.t >= b.t - 2592000000000
),
rows AS (
  SELECT utm_source, utm_medium, utm_campaign, u, 1 AS view, 0 AS purchase FROM touches
  UNION ALL SELECT utm_source, utm_medium, utm_campaign, NULL, 0, 1 FROM credited WHERE place = 1
)
SELECT utm_source, utm_medium, utm_campaign, CAST(sum(view) AS BIGINT) AS views, count(DISTINCT u) AS readers, CAST(sum(purchase) AS BIGINT) AS purchases
FROM rows GROUP BY ALL
