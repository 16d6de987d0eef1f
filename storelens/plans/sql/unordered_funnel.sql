has AS (
  SELECT user_pseudo_id, ga_session_id,
         bool_or(event_name = 'session_start') AS a1, bool_or(event_name = 'view_item') AS a2,
         bool_or(event_name = 'add_to_cart') AS a3, bool_or(event_name = 'purchase') AS a4
  FROM ev GROUP BY ALL
),
c AS (SELECT count(*) FILTER (a1) AS n1, count(*) FILTER (a1 AND a2) AS n2,
             count(*) FILTER (a1 AND a2 AND a3) AS n3, count(*) FILTER (a1 AND a2 AND a3 AND a4) AS n4 FROM has),
steps AS (
  SELECT 1 AS step_index, 'session_start' AS step, n1 AS sessions, NULL::DOUBLE AS step_rate, n1 AS base FROM c
  UNION ALL SELECT 2, 'view_item', n2, n2 / nullif(n1, 0), n1 FROM c
  UNION ALL SELECT 3, 'add_to_cart', n3, n3 / nullif(n2, 0), n1 FROM c
  UNION ALL SELECT 4, 'purchase', n4, n4 / nullif(n3, 0), n1 FROM c
)
SELECT CAST(step_index AS BIGINT) AS step_index, step, CAST(sessions AS BIGINT) AS sessions,
       CAST(step_rate AS DOUBLE) AS step_rate, sessions / nullif(base, 0) AS overall_rate
FROM steps
