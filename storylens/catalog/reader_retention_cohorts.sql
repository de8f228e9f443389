-- Weekly first-view cohorts and returns in later weeks.
WITH uw AS (SELECT DISTINCT user_pseudo_id, CAST(date_trunc('week', event_day) AS DATE) AS week
            FROM web_events WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL),
c AS (SELECT user_pseudo_id, min(week) AS cohort_week FROM uw GROUP BY ALL),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT c.cohort_week, CAST((uw.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       count(*) AS users, any_value(sz.cohort_size) AS cohort_size
FROM uw JOIN c USING (user_pseudo_id) JOIN sz USING (cohort_week)
GROUP BY c.cohort_week, uw.week
