-- Page views and distinct readers per event-time minute (UTC).
SELECT make_timestamp(event_timestamp - (event_timestamp % 60000000)) AS window_start,
       count(*) AS page_views, count(DISTINCT user_pseudo_id) AS users
FROM web_events WHERE event_name = 'page_view' GROUP BY 1
