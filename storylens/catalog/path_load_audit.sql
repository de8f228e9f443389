-- Per calendar day between the first and last loaded purchase day.
WITH p AS (
  SELECT *, CASE WHEN strftime(TRY_CAST(purchase_date AS DATE), '%Y-%m-%d') = purchase_date
                 THEN TRY_CAST(purchase_date AS DATE) END AS day
  FROM path_loads
),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM p),
days AS (SELECT CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
g AS (SELECT day, purchase_date, days_before_purchase, article_id, section, page_level, user_id, count(*) AS n
      FROM p GROUP BY ALL),
agg AS (
  SELECT day, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, count(DISTINCT user_id) AS buyers,
         CAST(sum(CASE WHEN coalesce(regexp_full_match(article_id, '[0-9]+'), false) THEN 0 ELSE n END) AS BIGINT) AS bad
  FROM g GROUP BY day
)
SELECT days.day AS purchase_date,
       CAST(coalesce(rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(distinct_rows, 0) AS BIGINT) AS distinct_rows,
       CAST(coalesce(buyers, 0) AS BIGINT) AS buyers,
       CAST(coalesce(bad, 0) AS BIGINT) AS bad_article_rows,
       coalesce(rows, 0) > 0 AS loaded
FROM days LEFT JOIN agg ON agg.day = days.day
