-- Per export day and target: source ready, already loaded, loadable.
WITH b AS (SELECT min(event_day) AS lo, max(event_day) AS hi FROM web_events),
days AS (SELECT CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
ev AS (SELECT DISTINCT event_day AS day FROM web_events),
pa AS (SELECT DISTINCT TRY_CAST(purchase_date AS DATE) AS day FROM path_loads
       WHERE strftime(TRY_CAST(purchase_date AS DATE), '%Y-%m-%d') = purchase_date),
en AS (SELECT DISTINCT purchase_date AS day FROM enriched_loads),
tot AS (SELECT max(as_of_date) AS newest FROM path_totals),
f AS (
  SELECT days.day,
         ev.day IS NOT NULL AS events_ready,
         pa.day IS NOT NULL AS paths_ready,
         en.day IS NOT NULL AS enriched_done,
         coalesce(days.day <= tot.newest, false) AS merged
  FROM days
  LEFT JOIN ev ON ev.day = days.day
  LEFT JOIN pa ON pa.day = days.day
  LEFT JOIN en ON en.day = days.day
  CROSS JOIN tot
)
SELECT day, 'purchase_paths' AS target, events_ready AS source_ready, paths_ready AS already_loaded,
       events_ready AND NOT paths_ready AS loadable FROM f
UNION ALL
SELECT day, 'enriched_paths', paths_ready, enriched_done, paths_ready AND NOT enriched_done FROM f
UNION ALL
SELECT day, 'running_totals', paths_ready, merged, paths_ready AND NOT merged FROM f
