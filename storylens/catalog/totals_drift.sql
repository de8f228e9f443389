-- Per story of the newest snapshot: summed daily buyer counts versus
-- lifetime distinct buyers in the loaded paths up to that day.
WITH t AS (SELECT max(as_of_date) AS as_of FROM path_totals),
snap AS (
  SELECT article_id, CAST(sum(coalesce(paths, 0)) AS BIGINT) AS paths
  FROM path_totals, t
  WHERE as_of_date = t.as_of AND article_id IS NOT NULL
  GROUP BY article_id
),
life AS (
  SELECT article_id, count(DISTINCT user_id) AS buyers
  FROM path_loads, t
  WHERE TRY_CAST(purchase_date AS DATE) <= t.as_of
  GROUP BY article_id
)
SELECT snap.article_id, snap.paths,
       CAST(coalesce(life.buyers, 0) AS BIGINT) AS lifetime_buyers,
       CAST(snap.paths - coalesce(life.buyers, 0) AS BIGINT) AS drift
FROM snap LEFT JOIN life ON life.article_id = snap.article_id
