-- Enriched rows of every loaded purchase day not yet enriched, each day with
-- the year-to-date metadata of its own run date (the day after it).
WITH paths AS (
  SELECT *, TRY_CAST(purchase_date AS DATE) AS pday FROM path_loads
  WHERE strftime(TRY_CAST(purchase_date AS DATE), '%Y-%m-%d') = purchase_date
),
todo AS (
  SELECT * FROM paths WHERE pday NOT IN (SELECT DISTINCT purchase_date FROM enriched_loads WHERE purchase_date IS NOT NULL)
),
needs AS (SELECT DISTINCT pday, article_id FROM todo),
flat AS (
  SELECT event_day,
    list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS article_id,
    nullif(split_part(replace(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value, 'm.', 'www.'), '?', 1), '') AS full_url,
    list_filter(event_params, lambda p: p.key = 'author')[1].value.string_value AS author,
    list_filter(event_params, lambda p: p.key = 'publish_date')[1].value.string_value AS publish_date,
    list_filter(event_params, lambda p: p.key = 'time_published')[1].value.string_value AS time_published,
    replace(list_filter(event_params, lambda p: p.key = 'page_section')[1].value.string_value, 'channel=', '') AS page_section,
    list_filter(event_params, lambda p: p.key = 'all_sections')[1].value.string_value AS all_sections,
    replace(list_filter(event_params, lambda p: p.key = 'subsection')[1].value.string_value, 'c7=', '') AS subsection,
    list_filter(event_params, lambda p: p.key = 'page_level')[1].value.string_value AS page_level,
    list_filter(event_params, lambda p: p.key = 'content_source')[1].value.string_value AS content_source,
    list_filter(event_params, lambda p: p.key = 'page_name')[1].value.string_value AS page_name
  FROM web_events
  WHERE event_name = 'page_view' AND list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value IS NOT NULL
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://stage')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://prod-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://rebrand-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'localhost')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'vercel')
    AND list_filter(event_params, lambda p: p.key = 'publish_date')[1].value.string_value IS NOT NULL AND NOT contains(list_filter(event_params, lambda p: p.key = 'publish_date')[1].value.string_value, ':')
    AND list_filter(event_params, lambda p: p.key = 'page_level')[1].value.string_value = 'story'
    AND list_filter(event_params, lambda p: p.key = 'subsection')[1].value.string_value IS NOT NULL AND list_filter(event_params, lambda p: p.key = 'subsection')[1].value.string_value <> 'comments'
),
counted AS (
  SELECT n.pday, f.article_id, f.full_url, f.author, f.publish_date, f.time_published, f.page_section,
         f.all_sections, f.subsection, f.page_level, f.content_source, f.page_name, count(*) AS views
  FROM flat f JOIN needs n
    ON CAST(f.article_id AS VARCHAR) = n.article_id
   AND f.event_day BETWEEN make_date(year(n.pday), 1, 1) AND n.pday
  GROUP BY ALL
),
parsed AS (SELECT *, regexp_extract(publish_date, '^([A-Za-z]+) ([0-9]{1,2}), ?([0-9]{4})$', ['m', 'd', 'y']) AS pdate_pd FROM counted),
variants AS (
  SELECT *,
    CASE WHEN publish_date IN ('no publish date', 'invalid date') THEN publish_date
         ELSE dayname(try_strptime(pdate_pd.y || '-' || lpad(coalesce(
           list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(pdate_pd.m)),
           list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(pdate_pd.m)))::VARCHAR, 2, '0')
           || '-' || lpad(pdate_pd.d, 2, '0'), '%Y-%m-%d')::DATE) END AS publish_dow,
    CAST(list_position(['12 am','1 am','2 am','3 am','4 am','5 am','6 am','7 am','8 am','9 am','10 am','11 am',
                        '12 pm','1 pm','2 pm','3 pm','4 pm','5 pm','6 pm','7 pm','8 pm','9 pm','10 pm','11 pm'],
                       time_published) - 1 AS BIGINT) AS time_published_24hr
  FROM parsed
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY pday, article_id
    ORDER BY views DESC, full_url ASC NULLS LAST, author ASC NULLS LAST, publish_date ASC NULLS LAST,
             publish_dow ASC NULLS LAST, time_published ASC NULLS LAST, page_section ASC NULLS LAST,
             all_sections ASC NULLS LAST, subsection ASC NULLS LAST, page_level ASC NULLS LAST,
             content_source ASC NULLS LAST, time_published_24hr ASC NULLS LAST, page_name ASC NULLS LAST
  ) AS rn
  FROM variants
),
top AS (
  SELECT pday, CAST(article_id AS VARCHAR) AS sid, author, subsection, page_name, publish_date,
         regexp_extract(publish_date, '^([A-Za-z]+) ([0-9]{1,2}), ?([0-9]{4})$', ['m', 'd', 'y']) AS pub_pd
  FROM ranked
  WHERE rn = 1 AND page_name IS NOT NULL AND publish_date IS NOT NULL
    AND NOT contains(publish_date, ':') AND publish_date <> 'invalid date'
)
SELECT DISTINCT
  todo.pday AS purchase_date, todo.days_before_purchase, todo.article_id, todo.section, todo.page_level,
  top.author, top.subsection, top.page_name, todo.user_id,
  try_strptime(pub_pd.y || '-' || lpad(coalesce(
           list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(pub_pd.m)),
           list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(pub_pd.m)))::VARCHAR, 2, '0')
           || '-' || lpad(pub_pd.d, 2, '0'), '%Y-%m-%d')::DATE AS pub_date
FROM todo JOIN top ON top.pday = todo.pday AND top.sid = todo.article_id
