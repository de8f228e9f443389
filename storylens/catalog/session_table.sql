-- One row per browser and session number.
WITH flat AS (
  SELECT user_pseudo_id, event_name, event_timestamp AS t,
         list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value AS full_url,
         list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS article_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
         list_filter(event_params, lambda p: p.key = 'dti_id')[1].value.int_value AS dti_id
  FROM web_events
),
s AS (
  SELECT *, event_name = 'page_view' AND full_url IS NOT NULL AND NOT regexp_matches(lower(full_url), 'https://stage|https://prod-|https://rebrand-|localhost|vercel') AS viewed
  FROM flat WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
),
views AS (
  SELECT *, row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY t, full_url) AS from_start,
         row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY t DESC, full_url) AS from_end
  FROM s WHERE viewed
),
ends AS (
  SELECT user_pseudo_id, ga_session_id, count(*) AS pageviews, count(DISTINCT article_id) AS stories,
         max(CASE WHEN from_start = 1 THEN full_url END) AS landing_url, max(CASE WHEN from_end = 1 THEN full_url END) AS exit_url
  FROM views GROUP BY ALL
),
spans AS (
  SELECT user_pseudo_id, ga_session_id, min(t) AS first_us, max(t) AS last_us, count(dti_id) > 0 AS logged_in,
         count(*) FILTER (event_name = 'purchase_complete') AS purchases
  FROM s GROUP BY ALL
)
SELECT user_pseudo_id, ga_session_id, first_us, last_us, coalesce(pageviews, 0) AS pageviews, coalesce(stories, 0) AS stories,
       landing_url, exit_url, logged_in, purchases
FROM spans LEFT JOIN ends USING (user_pseudo_id, ga_session_id)
