-- Kaplan-Meier estimate of the share of readers not subscribed, by days since their first story.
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
read AS (SELECT user_pseudo_id AS u, min(t) AS t0 FROM flat WHERE event_name = 'page_view' AND full_url IS NOT NULL AND NOT regexp_matches(lower(full_url), 'https://stage|https://prod-|https://rebrand-|localhost|vercel') AND page_level = 'story' AND dti_id IS NULL AND user_pseudo_id IS NOT NULL GROUP BY u),
p AS (SELECT user_pseudo_id AS u, t FROM flat WHERE event_name = 'purchase_complete'),
ends AS (
  SELECT t0, (SELECT min(t) FROM p WHERE p.u = read.u AND t > t0) AS bought FROM read
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.u = read.u AND t <= t0)
),
days AS (SELECT (coalesce(bought, (SELECT max(event_timestamp) FROM web_events)) - t0) // 86400000000 AS day, bought IS NOT NULL AS buyer FROM ends),
n AS (SELECT day, count(*) FILTER (buyer) AS buyers, count(*) FILTER (NOT buyer) AS censored FROM days GROUP BY day),
risk AS (SELECT day, CAST(sum(buyers + censored) OVER (ORDER BY day DESC) AS BIGINT) AS at_risk, buyers, censored FROM n)
SELECT day, at_risk, buyers, censored, product(1 - buyers / at_risk) OVER (ORDER BY day) AS not_subscribed FROM risk
