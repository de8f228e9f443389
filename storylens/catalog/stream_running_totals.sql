-- Per all-digit story id: summed daily distinct buyers and purchase days.
WITH g AS (SELECT DISTINCT article_id, purchase_date, user_id FROM path_loads
           WHERE regexp_full_match(article_id, '[0-9]+'))
SELECT article_id, count(user_id) AS paths, count(DISTINCT purchase_date) AS purchase_days
FROM g GROUP BY article_id
