-- Production story views by story age in days when viewed.
WITH v AS (
  SELECT event_day, list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS article_id,
         list_filter(event_params, lambda p: p.key = 'publish_date')[1].value.string_value AS pdt
  FROM web_events
  WHERE event_name = 'page_view' AND list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value IS NOT NULL
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://stage')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://prod-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'https://rebrand-')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'localhost')
    AND NOT contains(lower(list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value), 'vercel') AND list_filter(event_params, lambda p: p.key = 'page_level')[1].value.string_value = 'story'
),
x AS (SELECT *, regexp_extract(pdt, '^([A-Za-z]+) ([0-9]{1,2}), ?([0-9]{4})$', ['m', 'd', 'y']) AS pub_pd FROM v),
y AS (SELECT event_day, article_id, try_strptime(pub_pd.y || '-' || lpad(coalesce(
           list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(pub_pd.m)),
           list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(pub_pd.m)))::VARCHAR, 2, '0')
           || '-' || lpad(pub_pd.d, 2, '0'), '%Y-%m-%d')::DATE AS pub FROM x)
SELECT CAST(event_day - pub AS INTEGER) AS age_days, count(*) AS views, count(DISTINCT article_id) AS stories
FROM y WHERE article_id IS NOT NULL AND pub IS NOT NULL GROUP BY 1
