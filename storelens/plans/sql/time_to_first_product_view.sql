t AS (
  SELECT lt.landing_type,
         (epoch_us(e2.event_timestamp) - epoch_us(e1.event_timestamp)) / 1e6 AS seconds
  FROM progress p
  JOIN ev e1 ON e1.user_pseudo_id = p.user_pseudo_id AND e1.ga_session_id = p.ga_session_id AND e1.rn = p.r1
  JOIN ev e2 ON e2.user_pseudo_id = p.user_pseudo_id AND e2.ga_session_id = p.ga_session_id AND e2.rn = p.r2
  LEFT JOIN landing_typed lt ON lt.user_pseudo_id = p.user_pseudo_id AND lt.ga_session_id = p.ga_session_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY landing_type ORDER BY seconds) AS k, count(*) OVER (PARTITION BY landing_type) AS n FROM t)
SELECT landing_type, CAST(max(n) AS BIGINT) AS sessions,
       max(seconds) FILTER (k = CAST(ceil(n / 2) AS BIGINT)) AS median_seconds,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM r GROUP BY ALL
