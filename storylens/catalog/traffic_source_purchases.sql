-- Per source and medium: page views, readers, purchases, buyers.
SELECT traffic_source.source AS source, traffic_source.medium AS medium,
       count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
       count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'page_view') AS readers,
       count(*) FILTER (WHERE event_name = 'purchase_complete') AS purchases,
       count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'purchase_complete') AS buyers
FROM web_events GROUP BY 1, 2
