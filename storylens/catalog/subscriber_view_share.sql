-- Per day: views and readers with and without a subscriber id.
WITH v AS (
  SELECT event_day, user_pseudo_id, list_filter(event_params, lambda p: p.key = 'dti_id')[1].value.int_value IS NOT NULL AS sub
  FROM web_events WHERE event_name = 'page_view'
)
SELECT event_day,
       count(*) FILTER (WHERE sub) AS subscriber_views,
       count(*) FILTER (WHERE NOT sub) AS other_views,
       count(DISTINCT user_pseudo_id) FILTER (WHERE sub) AS subscriber_users,
       count(DISTINCT user_pseudo_id) FILTER (WHERE NOT sub) AS other_users
FROM v GROUP BY event_day
