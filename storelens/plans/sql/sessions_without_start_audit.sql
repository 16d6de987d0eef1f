s AS (
  SELECT user_pseudo_id, ga_session_id, bool_or(event_name = 'session_start') AS has_start,
         CAST(timezone('America/Los_Angeles', min(event_timestamp)) AS DATE) AS local_date
  FROM ev GROUP BY ALL
),
u AS (SELECT local_date, user_pseudo_id, count(*) AS n FROM s GROUP BY ALL),
top AS (SELECT local_date, max(n) AS top FROM u GROUP BY ALL)
SELECT s.local_date, CAST(count(*) AS BIGINT) AS sessions, CAST(count(*) FILTER (NOT has_start) AS BIGINT) AS without_start,
       count(*) FILTER (NOT has_start) / count(*) AS share, max(top.top) / count(*) AS monitor_share
FROM s JOIN top USING (local_date) GROUP BY s.local_date
