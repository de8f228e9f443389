-- Running totals as they stood on the newest export day.
SELECT * FROM path_totals
WHERE as_of_date = (SELECT max(as_of_date) FROM path_totals
                    WHERE as_of_date <= (SELECT max(event_day) FROM web_events))
