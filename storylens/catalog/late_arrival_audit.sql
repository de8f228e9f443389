-- Per export day: rows whose Chicago event day is earlier or later, and max lateness.
WITH r AS (SELECT event_day, CAST(timezone('America/Chicago', make_timestamptz(event_timestamp)) AS DATE) AS ld FROM web_events)
SELECT event_day, count(*) AS rows,
       count(*) FILTER (WHERE ld < event_day) AS late_rows,
       count(*) FILTER (WHERE ld > event_day) AS early_rows,
       CAST(coalesce(max(CASE WHEN ld < event_day THEN event_day - ld END), 0) AS INTEGER) AS max_days_late
FROM r GROUP BY event_day
