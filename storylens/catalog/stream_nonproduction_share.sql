-- Hourly page views, non-production views and their share.
WITH v AS (
  SELECT make_timestamp(event_timestamp - (event_timestamp % 3600000000)) AS window_start,
         list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value AS full_url
  FROM web_events WHERE event_name = 'page_view'
)
SELECT window_start, count(*) AS page_views,
       count(*) FILTER (WHERE NOT (full_url IS NOT NULL
    AND NOT contains(lower(full_url), 'https://stage')
    AND NOT contains(lower(full_url), 'https://prod-')
    AND NOT contains(lower(full_url), 'https://rebrand-')
    AND NOT contains(lower(full_url), 'localhost')
    AND NOT contains(lower(full_url), 'vercel'))) AS nonproduction,
       count(*) FILTER (WHERE NOT (full_url IS NOT NULL
    AND NOT contains(lower(full_url), 'https://stage')
    AND NOT contains(lower(full_url), 'https://prod-')
    AND NOT contains(lower(full_url), 'https://rebrand-')
    AND NOT contains(lower(full_url), 'localhost')
    AND NOT contains(lower(full_url), 'vercel'))) / count(*) AS share
FROM v GROUP BY window_start
