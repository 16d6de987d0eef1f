c AS (SELECT count(r1) AS n1, count(r2) AS n2, count(r3) AS n3, count(r4) AS n4 FROM progress),
steps AS (
  SELECT 1 AS step_index, 'session_start' AS step, n1 AS sessions, NULL::DOUBLE AS step_rate, n1 AS base FROM c
  UNION ALL SELECT 2, 'view_item', n2, n2 / nullif(n1, 0), n1 FROM c
  UNION ALL SELECT 3, 'add_to_cart', n3, n3 / nullif(n2, 0), n1 FROM c
  UNION ALL SELECT 4, 'purchase', n4, n4 / nullif(n3, 0), n1 FROM c
)
SELECT CAST(step_index AS BIGINT) AS step_index, step, CAST(sessions AS BIGINT) AS sessions,
       CAST(step_rate AS DOUBLE) AS step_rate, sessions / nullif(base, 0) AS overall_rate
FROM steps
