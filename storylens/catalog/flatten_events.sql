-- Every event with its parameter bag as typed, raw columns.
SELECT event_day, event_timestamp, event_name, user_pseudo_id,
       list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
       list_filter(event_params, lambda p: p.key = 'article_id')[1].value.int_value AS article_id,
       list_filter(event_params, lambda p: p.key = 'dti_id')[1].value.int_value AS dti_id,
       list_filter(event_params, lambda p: p.key = 'page_name')[1].value.string_value AS page_name,
       list_filter(event_params, lambda p: p.key = 'time_published')[1].value.string_value AS time_published,
       list_filter(event_params, lambda p: p.key = 'author')[1].value.string_value AS author,
       list_filter(event_params, lambda p: p.key = 'publish_date')[1].value.string_value AS publish_date,
       list_filter(event_params, lambda p: p.key = 'page_section')[1].value.string_value AS page_section,
       list_filter(event_params, lambda p: p.key = 'subsection')[1].value.string_value AS subsection,
       list_filter(event_params, lambda p: p.key = 'page_level')[1].value.string_value AS page_level,
       list_filter(event_params, lambda p: p.key = 'content_source')[1].value.string_value AS content_source,
       list_filter(event_params, lambda p: p.key = 'full_url')[1].value.string_value AS full_url,
       list_filter(event_params, lambda p: p.key = 'all_sections')[1].value.string_value AS all_sections
FROM web_events
