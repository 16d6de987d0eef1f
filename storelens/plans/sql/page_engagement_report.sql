located AS (
  SELECT user_pseudo_id, ga_session_id, event_timestamp, batch_event_index, event_name, msec,
    CASE WHEN rtrim(bare, '/') = '' THEN '/' ELSE rtrim(bare, '/') END AS page
  FROM (
    SELECT user_pseudo_id, event_timestamp, batch_event_index, event_name,
      list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
      list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS msec,
      regexp_extract(regexp_replace(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value,
                                    '^https?://(www\.|shop\.)?example\.com', ''), '^[^?#]*') AS bare
    FROM keyed
    WHERE event_timestamp >= TIMESTAMPTZ '2020-11-01 07:00:00+00' AND event_timestamp < TIMESTAMPTZ '2020-12-21 08:00:00+00'
      AND list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value IS NOT NULL
  )
),
viewed AS (SELECT DISTINCT user_pseudo_id, ga_session_id, page FROM located WHERE event_name = 'page_view'),
scrolled AS (SELECT DISTINCT user_pseudo_id, ga_session_id, page FROM located WHERE event_name = 'scroll'),
last_pages AS (
  SELECT page FROM located WHERE event_name = 'page_view'
  QUALIFY row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id
                             ORDER BY event_timestamp DESC, batch_event_index DESC NULLS FIRST, page DESC) = 1
),
totals AS (
  SELECT page, count(*) FILTER (event_name = 'page_view') AS views, coalesce(sum(msec), 0) / 1000 AS engaged_seconds
  FROM located GROUP BY page HAVING count(*) FILTER (event_name = 'page_view') > 0
)
SELECT page,
  CASE WHEN page = '/' THEN 'HOME'
       WHEN regexp_matches(page, '^/category(/|$)') THEN 'CATEGORY'
       WHEN regexp_matches(page, '^/product(/|$)') THEN 'PRODUCT'
       WHEN regexp_matches(page, '^/search(/|$)') THEN 'SEARCH'
       WHEN regexp_matches(page, '^/(cart|checkout)(/|$)') THEN 'CHECKOUT'
       ELSE 'OTHER' END AS page_type,
  views,
  (SELECT count(*) FROM viewed v WHERE v.page = t.page) AS sessions,
  engaged_seconds,
  engaged_seconds / views AS seconds_per_view,
  (SELECT count(*) FROM viewed v JOIN scrolled s USING (user_pseudo_id, ga_session_id, page) WHERE v.page = t.page) AS scrolled_sessions,
  (SELECT count(*) FROM last_pages l WHERE l.page = t.page) AS exits
FROM totals t
