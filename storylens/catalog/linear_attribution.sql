-- Buyer-day credit spread evenly over its counted rows.
WITH c AS (SELECT * FROM path_loads WHERE regexp_full_match(article_id, '[0-9]+')),
r AS (SELECT purchase_date, user_id, count(*) AS r FROM c GROUP BY ALL)
SELECT article_id, sum(1.0 / r) AS credit, count(DISTINCT (purchase_date, user_id)) AS paths, count(*) AS views
FROM c JOIN r USING (purchase_date, user_id) GROUP BY article_id
