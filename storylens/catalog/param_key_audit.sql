-- Per parameter key: events with it, entries, values per slot, events repeating it.
WITH e AS (SELECT row_number() OVER () AS rid, event_params FROM web_events),
entries AS (SELECT rid, unnest(event_params) AS x FROM e),
per AS (
  SELECT rid, x.key AS key, count(*) AS n,
         count(x.value.string_value) AS ns, count(x.value.int_value) AS ni
  FROM entries GROUP BY rid, x.key
)
SELECT key, count(*) AS events, CAST(sum(n) AS BIGINT) AS entries,
       CAST(sum(ns) AS BIGINT) AS string_values, CAST(sum(ni) AS BIGINT) AS int_values,
       count(*) FILTER (WHERE n > 1) AS repeated_events
FROM per GROUP BY key
