WITH RECURSIVE logins AS (
  SELECT DISTINCT user_pseudo_id AS browser, list_filter(event_params, lambda p: p.key = 'dti_id')[1].value.int_value AS account
  FROM web_events WHERE user_pseudo_id IS NOT NULL
),
links AS (
  SELECT DISTINCT a.browser, b.browser AS other FROM logins a JOIN logins b ON a.account = b.account
),
reach AS (
  SELECT DISTINCT browser, browser AS other FROM logins
  UNION
  SELECT r.browser, l.other FROM reach r JOIN links l ON r.other = l.browser
),
people AS (SELECT browser, min(other) AS person_id FROM reach GROUP BY browser)
SELECT p.browser AS user_pseudo_id, p.person_id, s.browsers, s.accounts
FROM people p
JOIN (
  SELECT person_id, count(DISTINCT browser) AS browsers, count(DISTINCT account) AS accounts
  FROM people JOIN logins USING (browser) GROUP BY person_id
) s USING (person_id)
