-- Per day: first-time and returning browsers.
WITH ud AS (SELECT DISTINCT user_pseudo_id, event_day FROM web_events WHERE user_pseudo_id IS NOT NULL),
f AS (SELECT user_pseudo_id, min(event_day) AS first_day FROM ud GROUP BY ALL)
SELECT ud.event_day,
       count(*) FILTER (WHERE ud.event_day = f.first_day) AS new_users,
       count(*) FILTER (WHERE ud.event_day > f.first_day) AS returning_users
FROM ud JOIN f USING (user_pseudo_id) GROUP BY ud.event_day
