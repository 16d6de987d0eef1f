s AS (
  SELECT user_pseudo_id, ga_session_id, min(event_timestamp) AS session_start_ts, max(event_timestamp) AS session_end_ts,
         bool_or(event_name = 'session_start') AS has_start, count(*) AS event_count,
         count(*) FILTER (event_name = 'page_view') AS page_views
  FROM ev_all GROUP BY ALL
),
l AS (
  SELECT user_pseudo_id, ga_session_id, page_location AS landing_page FROM (
    SELECT *, row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY rn) AS k
    FROM ev_all WHERE page_location IS NOT NULL) WHERE k = 1
),
f AS (SELECT * FROM ev_all WHERE rn = 1)
SELECT s.user_pseudo_id, s.ga_session_id, s.session_start_ts, s.session_end_ts,
       CAST(timezone('America/Los_Angeles', s.session_start_ts) AS DATE) AS local_date, s.has_start,
       CAST(s.event_count AS BIGINT) AS event_count, CAST(s.page_views AS BIGINT) AS page_views, l.landing_page,
       f.source, f.medium, f.device_category, f.operating_system, f.country
FROM s JOIN f USING (user_pseudo_id, ga_session_id) LEFT JOIN l USING (user_pseudo_id, ga_session_id)
