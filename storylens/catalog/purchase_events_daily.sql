-- Every purchase with its day, subscriber id, session key, browser and time.
SELECT CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS purchase_date,
       list_filter(event_params, lambda p: p.key = 'dti_id')[1].value.int_value AS sub_id,
       user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_id,
       user_pseudo_id,
       event_timestamp AS purchase_timestamp
FROM web_events
WHERE event_name = 'purchase_complete'
