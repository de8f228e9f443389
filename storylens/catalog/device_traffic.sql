-- Per day and device category: page views, readers, purchases.
SELECT event_day, device.category AS category,
       count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
       count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'page_view') AS users,
       count(*) FILTER (WHERE event_name = 'purchase_complete') AS purchases
FROM web_events
GROUP BY event_day, device.category
