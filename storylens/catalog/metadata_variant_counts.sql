-- Per story over 30 days: variants, their views, the top views and ties at the top.
WITH v AS (
WITH d AS (SELECT max(event_day) + 1 AS run_date FROM web_events),
flat AS (
  SELECT
    list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS article_id,
    list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value AS full_url,
    list_filter(event_params, lambda p: p.key = 'author')[1].value.string_value AS author,
    list_filter(event_params, lambda p: p.key = 'publish_date')[1].value.string_value AS publish_date,
    list_filter(event_params, lambda p: p.key = 'time_published')[1].value.string_value AS time_published,
    list_filter(event_params, lambda p: p.key = 'page_section')[1].value.string_value AS page_section,
    list_filter(event_params, lambda p: p.key = 'all_sections')[1].value.string_value AS all_sections,
    list_filter(event_params, lambda p: p.key = 'subsection')[1].value.string_value AS subsection,
    list_filter(event_params, lambda p: p.key = 'page_level')[1].value.string_value AS page_level,
    list_filter(event_params, lambda p: p.key = 'content_source')[1].value.string_value AS content_source,
    list_filter(event_params, lambda p: p.key = 'page_name')[1].value.string_value AS page_name
  FROM web_events, d
  WHERE event_name = 'page_view'
    AND event_day BETWEEN d.run_date - 30 AND d.run_date - 1
),
kept AS (
  SELECT * FROM flat
  WHERE full_url IS NOT NULL
    AND NOT contains(lower(full_url), 'https://stage')
    AND NOT contains(lower(full_url), 'https://prod-')
    AND NOT contains(lower(full_url), 'https://rebrand-')
    AND NOT contains(lower(full_url), 'localhost')
    AND NOT contains(lower(full_url), 'vercel')
    AND publish_date IS NOT NULL AND NOT contains(publish_date, ':')
    AND page_level = 'story'
    AND subsection IS NOT NULL AND subsection <> 'comments'
),
cleaned AS (
  SELECT
    article_id,
    nullif(split_part(replace(full_url, 'm.', 'www.'), '?', 1), '') AS full_url,
    author, publish_date, time_published,
    replace(page_section, 'channel=', '') AS page_section,
    all_sections,
    replace(subsection, 'c7=', '') AS subsection,
    page_level, content_source, page_name
  FROM kept
),
grouped AS (
  SELECT article_id, full_url, author, publish_date, time_published, page_section,
         all_sections, subsection, page_level, content_source, page_name, count(*) AS views
  FROM cleaned
  GROUP BY ALL
),
parsed AS (
  SELECT *,
    regexp_extract(publish_date, '^([A-Za-z]+) ([0-9]{1,2}), ?([0-9]{4})$', ['m', 'd', 'y']) AS pd
  FROM grouped
),
dated AS (
  SELECT *,
    coalesce(
      list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(pd.m)),
      list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(pd.m))
    ) AS mon
  FROM parsed
)
SELECT
  article_id, full_url, author, publish_date,
  CASE WHEN publish_date IN ('no publish date', 'invalid date') THEN publish_date
       ELSE dayname(try_strptime(pd.y || '-' || lpad(mon::VARCHAR, 2, '0') || '-' || lpad(pd.d, 2, '0'), '%Y-%m-%d'))
  END AS publish_dow,
  time_published, page_section, all_sections, subsection, page_level, content_source,
  CAST(list_position(['12 am','1 am','2 am','3 am','4 am','5 am','6 am','7 am','8 am','9 am','10 am','11 am',
                      '12 pm','1 pm','2 pm','3 pm','4 pm','5 pm','6 pm','7 pm','8 pm','9 pm','10 pm','11 pm'],
                     time_published) - 1 AS BIGINT) AS time_published_24hr,
  page_name,
  views
FROM dated
)
SELECT article_id, count(*) AS variants, CAST(sum(views) AS BIGINT) AS views,
       max(views) AS top_views,
       count(*) FILTER (WHERE views = (SELECT max(v2.views) FROM v v2 WHERE v2.article_id IS NOT DISTINCT FROM v.article_id)) AS tied_top
FROM v GROUP BY article_id
