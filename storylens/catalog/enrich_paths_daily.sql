-- Paths of the newest loaded purchase day with metadata from the
-- year-to-date story report of the following run date; distinct rows.
WITH d AS (SELECT CAST(max(purchase_date) AS DATE) + 1 AS run_date FROM path_loads),
r_flat AS (
  SELECT
    user_pseudo_id,
    list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS article_id,
    list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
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
    AND event_day BETWEEN make_date(year(d.run_date - 1), 1, 1) AND d.run_date - 1
),
r_prod AS (
  SELECT * FROM r_flat
  WHERE full_url IS NOT NULL
    AND NOT contains(lower(full_url), 'https://stage')
    AND NOT contains(lower(full_url), 'https://prod-')
    AND NOT contains(lower(full_url), 'https://rebrand-')
    AND NOT contains(lower(full_url), 'localhost')
    AND NOT contains(lower(full_url), 'vercel')
),
r_traffic AS (
  SELECT article_id,
         count(*) AS pageviews,
         count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
                             THEN user_pseudo_id || ' ' || ga_session_id::VARCHAR END) AS sessions,
         count(DISTINCT user_pseudo_id) AS users
  FROM r_prod
  WHERE publish_date IS NOT NULL AND NOT contains(publish_date, ':')
  GROUP BY article_id
),
r_grouped AS (
  SELECT
    article_id,
    nullif(split_part(replace(full_url, 'm.', 'www.'), '?', 1), '') AS full_url,
    author, publish_date, time_published,
    replace(page_section, 'channel=', '') AS page_section,
    all_sections,
    replace(subsection, 'c7=', '') AS subsection,
    page_level, content_source, page_name, count(*) AS views
  FROM r_prod
  WHERE publish_date IS NOT NULL AND NOT contains(publish_date, ':')
    AND page_level = 'story'
    AND subsection IS NOT NULL AND subsection <> 'comments'
  GROUP BY ALL
),
r_parsed AS (
  SELECT *, regexp_extract(publish_date, '^([A-Za-z]+) ([0-9]{1,2}), ?([0-9]{4})$', ['m', 'd', 'y']) AS pdate_pd FROM r_grouped
),
r_variants AS (
  SELECT
    article_id, full_url, author, publish_date,
    CASE WHEN publish_date IN ('no publish date', 'invalid date') THEN publish_date
         ELSE dayname(try_strptime(pdate_pd.y || '-' || lpad(coalesce(
           list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(pdate_pd.m)),
           list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(pdate_pd.m)))::VARCHAR, 2, '0')
           || '-' || lpad(pdate_pd.d, 2, '0'), '%Y-%m-%d')::DATE)
    END AS publish_dow,
    time_published, page_section, all_sections, subsection, page_level, content_source,
    CAST(list_position(['12 am','1 am','2 am','3 am','4 am','5 am','6 am','7 am','8 am','9 am','10 am','11 am',
                        '12 pm','1 pm','2 pm','3 pm','4 pm','5 pm','6 pm','7 pm','8 pm','9 pm','10 pm','11 pm'],
                       time_published) - 1 AS BIGINT) AS time_published_24hr,
    page_name, views
  FROM r_parsed
),
r_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY article_id
    ORDER BY views DESC, full_url ASC NULLS LAST, author ASC NULLS LAST, publish_date ASC NULLS LAST,
             publish_dow ASC NULLS LAST, time_published ASC NULLS LAST, page_section ASC NULLS LAST,
             all_sections ASC NULLS LAST, subsection ASC NULLS LAST, page_level ASC NULLS LAST,
             content_source ASC NULLS LAST, time_published_24hr ASC NULLS LAST, page_name ASC NULLS LAST
  ) AS rn
  FROM r_variants
),
r_report AS (
  SELECT
    r.article_id,
    CASE WHEN r.article_id IS NOT NULL THEN r.full_url END AS full_url,
    CASE WHEN r.article_id IS NOT NULL THEN r.author END AS author,
    CASE WHEN r.article_id IS NOT NULL THEN r.publish_date END AS publish_date,
    CASE WHEN r.article_id IS NOT NULL THEN r.publish_dow END AS publish_dow,
    CASE WHEN r.article_id IS NOT NULL THEN r.time_published END AS time_published,
    CASE WHEN r.article_id IS NOT NULL THEN r.page_section END AS page_section,
    CASE WHEN r.article_id IS NOT NULL THEN r.all_sections END AS all_sections,
    CASE WHEN r.article_id IS NOT NULL THEN r.subsection END AS subsection,
    CASE WHEN r.article_id IS NOT NULL THEN r.page_level END AS page_level,
    CASE WHEN r.article_id IS NOT NULL THEN r.content_source END AS content_source,
    t.pageviews, t.sessions, t.users,
    CASE WHEN r.article_id IS NOT NULL THEN r.time_published_24hr END AS time_published_24hr,
    r.page_name
  FROM r_ranked r
  LEFT JOIN r_traffic t ON t.article_id = r.article_id
  WHERE r.rn = 1
),
paths AS (
  SELECT * FROM path_loads, d WHERE purchase_date = strftime(d.run_date - 1, '%Y-%m-%d')
),
s AS (
  SELECT CAST(article_id AS VARCHAR) AS sid, author, subsection, page_name, publish_date,
         regexp_extract(publish_date, '^([A-Za-z]+) ([0-9]{1,2}), ?([0-9]{4})$', ['m', 'd', 'y']) AS pub_pd
  FROM r_report
  WHERE article_id IS NOT NULL AND page_name IS NOT NULL AND publish_date IS NOT NULL
    AND NOT contains(publish_date, ':') AND publish_date <> 'invalid date'
)
SELECT DISTINCT
  CAST(paths.purchase_date AS DATE) AS purchase_date,
  paths.days_before_purchase, paths.article_id, paths.section, paths.page_level,
  s.author, s.subsection, s.page_name, paths.user_id,
  try_strptime(pub_pd.y || '-' || lpad(coalesce(
           list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(pub_pd.m)),
           list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(pub_pd.m)))::VARCHAR, 2, '0')
           || '-' || lpad(pub_pd.d, 2, '0'), '%Y-%m-%d')::DATE AS pub_date
FROM paths JOIN s ON s.sid = paths.article_id
