STANDALONE
WITH d AS (SELECT DISTINCT * FROM ga_events),
t AS (
  SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) - CAST(timezone('America/Los_Angeles', event_timestamp) AS DATE) AS lag_days,
         user_pseudo_id, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid
  FROM d
)
SELECT CAST(lag_days AS BIGINT) AS lag_days, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT {'u': user_pseudo_id, 's': sid}) FILTER (WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL) AS BIGINT) AS sessions
FROM t GROUP BY ALL
