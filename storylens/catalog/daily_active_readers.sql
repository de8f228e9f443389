-- Per day: distinct readers that day and over the 7 days ending that day.
WITH ud AS (SELECT DISTINCT user_pseudo_id, event_day FROM web_events
            WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL),
days AS (SELECT DISTINCT event_day FROM ud)
SELECT days.event_day,
       count(DISTINCT ud.user_pseudo_id) FILTER (WHERE ud.event_day = days.event_day) AS daily_users,
       count(DISTINCT ud.user_pseudo_id) AS weekly_users
FROM days JOIN ud ON ud.event_day BETWEEN days.event_day - 6 AND days.event_day
GROUP BY days.event_day
