-- Per day offset: rows, buyer-days, stories.
SELECT days_before_purchase, count(*) AS rows,
       count(DISTINCT (purchase_date, user_id)) AS paths,
       count(DISTINCT article_id) AS stories
FROM path_loads GROUP BY 1
