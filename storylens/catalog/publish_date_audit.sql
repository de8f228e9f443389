-- Page views and stories per class of publish-date text.
WITH v AS (
  SELECT list_filter(event_params, lambda p: p.key = 'publish_date')[1].value.string_value AS pd, list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS article_id
  FROM web_events WHERE event_name = 'page_view'
),
c AS (
  SELECT *, regexp_extract(pd, '^([A-Za-z]+) ([0-9]{1,2}), ?([0-9]{4})$', ['m', 'd', 'y']) AS pub_pd FROM v
)
SELECT CASE WHEN pd IS NULL THEN 'missing'
            WHEN pd = 'no publish date' THEN 'no publish date'
            WHEN pd = 'invalid date' THEN 'invalid date'
            WHEN contains(pd, ':') THEN 'timestamp'
            WHEN try_strptime(pub_pd.y || '-' || lpad(coalesce(
           list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(pub_pd.m)),
           list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(pub_pd.m)))::VARCHAR, 2, '0')
           || '-' || lpad(pub_pd.d, 2, '0'), '%Y-%m-%d')::DATE IS NOT NULL THEN 'long date'
            ELSE 'other' END AS date_class,
       count(*) AS views, count(DISTINCT article_id) AS stories
FROM c GROUP BY 1
