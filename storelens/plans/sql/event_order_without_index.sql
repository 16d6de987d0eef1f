STANDALONE
WITH d AS (SELECT DISTINCT * FROM ga_events WHERE user_pseudo_id IS NOT NULL),
e AS (
  SELECT user_pseudo_id, event_timestamp, event_name,
         list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
         CASE event_name WHEN 'session_start' THEN 1 WHEN 'view_item' THEN 2 WHEN 'add_to_cart' THEN 3 WHEN 'purchase' THEN 4 ELSE 5 END AS place
  FROM d
)
SELECT user_pseudo_id, event_timestamp, event_name, page_location,
       row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp, place, event_name, page_location NULLS LAST) AS event_seq
FROM e
