-- Each story's successive headlines with the days they were valid and the story's views then.
WITH flat AS (
  SELECT event_day,
         list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS article_id,
         list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value AS full_url,
         list_filter(event_params, lambda p: p.key = 'page_name')[1].value.string_value AS page_name,
         list_filter(event_params, lambda p: p.key = 'publish_date')[1].value.string_value AS publish_date,
         list_filter(event_params, lambda p: p.key = 'page_level')[1].value.string_value AS page_level,
         list_filter(event_params, lambda p: p.key = 'subsection')[1].value.string_value AS subsection
  FROM web_events WHERE event_name = 'page_view'
),
counted AS (
  SELECT article_id, event_day, page_name, count(*) AS n FROM flat
  WHERE article_id >= 0 AND page_name IS NOT NULL AND page_level = 'story' AND subsection <> 'comments' AND NOT contains(publish_date, ':') AND full_url IS NOT NULL AND NOT regexp_matches(lower(full_url), 'https://stage|https://prod-|https://rebrand-|localhost|vercel')
  GROUP BY ALL
),
ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY article_id, event_day) AS views,
         row_number() OVER (PARTITION BY article_id, event_day ORDER BY n DESC, page_name) AS place
  FROM counted
),
days AS (SELECT *, lag(page_name) OVER (PARTITION BY article_id ORDER BY event_day) AS earlier FROM ranked WHERE place = 1),
numbered AS (SELECT *, sum(CASE WHEN earlier = page_name THEN 0 ELSE 1 END) OVER (PARTITION BY article_id ORDER BY event_day) AS version FROM days),
versions AS (SELECT article_id, version, min(page_name) AS page_name, min(event_day) AS valid_from, sum(views) AS pageviews FROM numbered GROUP BY ALL)
SELECT article_id, version, page_name, valid_from,
       lead(valid_from) OVER (PARTITION BY article_id ORDER BY version) - 1 AS valid_to, pageviews
FROM versions
