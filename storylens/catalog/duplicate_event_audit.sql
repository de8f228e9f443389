-- Per export day: rows, distinct rows and repeated rows.
WITH c AS (SELECT event_day, count(*) AS n FROM web_events GROUP BY ALL),
g AS (
  SELECT event_day, event_date, event_timestamp, event_name, user_pseudo_id, event_params,
         event_bundle_sequence_id, device, traffic_source, count(*) AS n
  FROM web_events GROUP BY ALL
)
SELECT event_day, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM g GROUP BY event_day
