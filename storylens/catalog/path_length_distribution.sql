-- Buyer-days by path length.
WITH b AS (SELECT purchase_date, user_id, count(*) AS length FROM path_loads GROUP BY ALL)
SELECT length, count(*) AS paths FROM b GROUP BY length
