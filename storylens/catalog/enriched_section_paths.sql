-- Per purchase day and subsection of distinct enriched rows.
WITH e AS (SELECT DISTINCT * FROM enriched_loads)
SELECT purchase_date, subsection, count(DISTINCT user_id) AS buyers,
       count(DISTINCT article_id) AS stories, count(*) AS rows
FROM e GROUP BY 1, 2
