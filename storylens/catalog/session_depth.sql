-- Sessions by number of production page views over 30 days.
WITH d AS (SELECT max(event_day) + 1 AS run_date FROM web_events),
v AS (
  SELECT user_pseudo_id, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid FROM (SELECT event_day, user_pseudo_id, event_timestamp, event_params
  FROM web_events, d
  WHERE event_name = 'page_view' AND event_day BETWEEN d.run_date - 30 AND d.run_date - 1 AND list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value IS NOT NULL
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://stage')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://prod-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://rebrand-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'localhost')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'vercel')) x
),
s AS (SELECT user_pseudo_id, sid, count(*) AS depth FROM v
      WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL GROUP BY ALL)
SELECT depth, count(*) AS sessions FROM s GROUP BY depth
