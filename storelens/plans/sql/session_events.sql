-- Shared CTEs: flat events with both ids, exact repeats once, numbered in session order.
-- ev_all covers the whole export; ev keeps local (America/Los_Angeles) dates 2020-11-01..2020-12-20,
-- which is the UTC range [2020-11-01 07:00, 2020-12-21 08:00).
keyed AS (
  SELECT DISTINCT * FROM ga_events
  WHERE user_pseudo_id IS NOT NULL
    AND list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value IS NOT NULL
),
flat_all AS (
  SELECT
    user_pseudo_id,
    list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
    list_filter(event_params, lambda p: p.key = 'ga_session_number')[1].value.int_value AS ga_session_number,
    event_timestamp,
    CAST(timezone('America/Los_Angeles', event_timestamp) AS DATE) AS local_date,
    event_name,
    batch_event_index,
    list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
    traffic_source.source AS source,
    traffic_source.medium AS medium,
    device.category AS device_category,
    device.operating_system AS operating_system,
    geo.country AS country
  FROM keyed
),
ev_all AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_pseudo_id, ga_session_id
    ORDER BY event_timestamp, batch_event_index NULLS LAST, event_name, page_location NULLS FIRST,
             source NULLS FIRST, medium NULLS FIRST, device_category NULLS FIRST,
             operating_system NULLS FIRST, country NULLS FIRST) AS rn
  FROM flat_all
),
ev AS (
  SELECT * FROM ev_all
  WHERE event_timestamp >= TIMESTAMPTZ '2020-11-01 07:00:00+00'
    AND event_timestamp < TIMESTAMPTZ '2020-12-21 08:00:00+00'
),
-- Ordered funnel by successive joins: the first step event numbered after the previous step's.
f1 AS (SELECT user_pseudo_id, ga_session_id, min(rn) AS r1 FROM ev WHERE event_name = 'session_start' GROUP BY ALL),
f2 AS (SELECT f1.user_pseudo_id, f1.ga_session_id, r1, min(e.rn) AS r2 FROM f1 LEFT JOIN ev e
       ON e.user_pseudo_id = f1.user_pseudo_id AND e.ga_session_id = f1.ga_session_id
      AND e.event_name = 'view_item' AND e.rn > f1.r1 GROUP BY ALL),
f3 AS (SELECT f2.user_pseudo_id, f2.ga_session_id, r1, r2, min(e.rn) AS r3 FROM f2 LEFT JOIN ev e
       ON e.user_pseudo_id = f2.user_pseudo_id AND e.ga_session_id = f2.ga_session_id
      AND e.event_name = 'add_to_cart' AND e.rn > f2.r2 GROUP BY ALL),
progress AS (SELECT f3.user_pseudo_id, f3.ga_session_id, r1, r2, r3, min(e.rn) AS r4 FROM f3 LEFT JOIN ev e
       ON e.user_pseudo_id = f3.user_pseudo_id AND e.ga_session_id = f3.ga_session_id
      AND e.event_name = 'purchase' AND e.rn > f3.r3 GROUP BY ALL),
first_event AS (SELECT * FROM ev WHERE rn = 1),
landing AS (
  SELECT user_pseudo_id, ga_session_id, page_location AS landing_page FROM (
    SELECT user_pseudo_id, ga_session_id, page_location,
           row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY rn) AS k
    FROM ev WHERE page_location IS NOT NULL) WHERE k = 1
),
landing_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_extract(normalized_landing_page, '^[^?#]*'), '/*') THEN 'HOME'
         WHEN regexp_matches(normalized_landing_page, '^/category(/|[?#]|$)') THEN 'CATEGORY'
         WHEN regexp_matches(normalized_landing_page, '^/product(/|[?#]|$)') THEN 'PRODUCT'
         WHEN regexp_matches(normalized_landing_page, '^/search(/|[?#]|$)') THEN 'SEARCH'
         WHEN regexp_matches(normalized_landing_page, '^/(cart|checkout)(/|[?#]|$)') THEN 'CHECKOUT'
         ELSE 'OTHER' END AS landing_type
  FROM (
    SELECT user_pseudo_id, ga_session_id, landing_page,
      CASE WHEN landing_page IS NULL OR landing_page = '' THEN '/'
           WHEN c IN ('', '/') THEN '/'
           ELSE regexp_replace(c, '/+$', '') END AS normalized_landing_page
    FROM (SELECT *, regexp_replace(landing_page, '^https?://(www\.|shop\.)?example\.com', '') AS c FROM landing)
  )
),
sessions_all AS (
  SELECT user_pseudo_id, ga_session_id, bool_or(event_name = 'session_start') AS has_start
  FROM ev GROUP BY ALL
),
page_rows AS (
  SELECT user_pseudo_id, ga_session_id, rn,
    CASE WHEN page_location = '' OR c IN ('', '/') THEN '/' ELSE regexp_replace(c, '/+$', '') END AS page_path
  FROM (SELECT *, regexp_replace(page_location, '^https?://(www\.|shop\.)?example\.com', '') AS c FROM ev
        WHERE event_name = 'page_view' AND page_location IS NOT NULL)
),
page_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_extract(page_path, '^[^?#]*'), '/*') THEN 'HOME'
         WHEN regexp_matches(page_path, '^/category(/|[?#]|$)') THEN 'CATEGORY'
         WHEN regexp_matches(page_path, '^/product(/|[?#]|$)') THEN 'PRODUCT'
         WHEN regexp_matches(page_path, '^/search(/|[?#]|$)') THEN 'SEARCH'
         WHEN regexp_matches(page_path, '^/(cart|checkout)(/|[?#]|$)') THEN 'CHECKOUT'
         ELSE 'OTHER' END AS page_type
  FROM page_rows
),
pages AS (
  SELECT user_pseudo_id, ga_session_id,
    CAST(row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY rn) AS BIGINT) AS position,
    page_path, page_type,
    coalesce(lead(page_type) OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY rn), '(exit)') AS next_type,
    first_value(page_type) OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY rn) AS landing_type,
    CAST(count(*) OVER (PARTITION BY user_pseudo_id, ga_session_id) AS BIGINT) AS depth
  FROM page_typed
)
