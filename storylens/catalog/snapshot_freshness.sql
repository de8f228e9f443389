-- Per table and Chicago day of the write: writes, first and last write, created that day.
WITH w AS (
  SELECT table_name,
         CAST(timezone('America/Chicago', to_timestamp(last_modified_time / 1000.0)) AS DATE) AS day,
         make_timestamp(last_modified_time * 1000) AS wt,
         CAST(timezone('America/Chicago', creation_time) AS DATE) AS created_day
  FROM table_versions
)
SELECT table_name, day, count(*) AS writes, min(wt) AS first_write, max(wt) AS last_write,
       coalesce(bool_or(created_day = day), false) AS created
FROM w
GROUP BY table_name, day
