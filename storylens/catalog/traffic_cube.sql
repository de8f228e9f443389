-- 30-day production traffic by section, device and medium, with every subtotal.
WITH d AS (SELECT max(event_day) + 1 AS run_date FROM web_events),
flat AS (
  SELECT user_pseudo_id, device.category AS device, traffic_source.medium AS medium,
         list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value AS full_url,
         replace(list_filter(event_params, lambda p: p.key = 'page_section')[1].value.string_value, 'channel=', '') AS page_section,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid
  FROM web_events, d WHERE event_name = 'page_view' AND event_day BETWEEN d.run_date - 30 AND d.run_date - 1
)
SELECT grouping(page_section) = 0 AS by_section, grouping(device) = 0 AS by_device, grouping(medium) = 0 AS by_medium,
       page_section, device, medium, count(*) AS pageviews,
       count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND sid IS NOT NULL THEN user_pseudo_id || ' ' || sid::VARCHAR END) AS sessions,
       count(DISTINCT user_pseudo_id) AS users
FROM flat WHERE full_url IS NOT NULL AND NOT regexp_matches(lower(full_url), 'https://stage|https://prod-|https://rebrand-|localhost|vercel')
GROUP BY CUBE (page_section, device, medium)
