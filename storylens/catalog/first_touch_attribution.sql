-- Buyer-day credit shared among its first-read stories.
WITH c AS (SELECT * FROM path_loads WHERE regexp_full_match(article_id, '[0-9]+')),
s AS (SELECT purchase_date, user_id, article_id, min(days_before_purchase) AS d FROM c GROUP BY ALL),
b AS (SELECT purchase_date, user_id, min(d) AS best FROM s GROUP BY ALL),
t AS (SELECT s.* FROM s JOIN b USING (purchase_date, user_id) WHERE s.d = b.best),
m AS (SELECT purchase_date, user_id, count(*) AS m FROM t GROUP BY ALL)
SELECT article_id, sum(1.0 / m) AS credit, count(*) AS paths
FROM t JOIN m USING (purchase_date, user_id) GROUP BY article_id
