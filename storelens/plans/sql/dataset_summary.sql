win AS (
  SELECT * FROM ga_events
  WHERE event_timestamp >= TIMESTAMPTZ '2020-11-01 07:00:00+00' AND event_timestamp < TIMESTAMPTZ '2020-12-21 08:00:00+00'
)
SELECT CAST((SELECT count(DISTINCT user_pseudo_id) FROM ev) AS BIGINT) AS users,
       CAST((SELECT count(*) FROM sessions_all) AS BIGINT) AS sessions,
       CAST((SELECT count(*) FROM sessions_all WHERE has_start) AS BIGINT) AS started_sessions,
       CAST((SELECT count(*) FROM ev) AS BIGINT) AS events,
       (SELECT min(local_date) FROM ev) AS first_date,
       (SELECT max(local_date) FROM ev) AS last_date,
       CAST((SELECT count(*) FROM win WHERE user_pseudo_id IS NULL
              OR list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value IS NULL) AS BIGINT) AS excluded_rows
