-- Each buyer-day's stories in reading order.
SELECT purchase_date, user_id,
       list(article_id ORDER BY days_before_purchase, article_id) AS articles,
       count(*) AS views, min(days_before_purchase) AS earliest
FROM path_loads GROUP BY purchase_date, user_id
