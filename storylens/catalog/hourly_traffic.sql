-- Production page views and readers per Chicago date and hour.
WITH v AS (
  SELECT timezone('America/Chicago', make_timestamptz(event_timestamp)) AS lt, user_pseudo_id
  FROM web_events WHERE event_name = 'page_view' AND list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value IS NOT NULL
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://stage')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://prod-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://rebrand-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'localhost')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'vercel')
)
SELECT CAST(lt AS DATE) AS local_date, CAST(hour(lt) AS INTEGER) AS hour,
       count(*) AS views, count(DISTINCT user_pseudo_id) AS users
FROM v GROUP BY 1, 2
