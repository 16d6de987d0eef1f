c AS (SELECT count(r2) AS n2, count(r3) AS n3, count(r4) AS n4 FROM progress WHERE r2 IS NOT NULL),
steps AS (
  SELECT 2 AS step_index, 'view_item' AS step, n2 AS sessions, NULL::DOUBLE AS step_rate FROM c
  UNION ALL SELECT 3, 'add_to_cart', n3, n3 / nullif(n2, 0) FROM c
  UNION ALL SELECT 4, 'purchase', n4, n4 / nullif(n3, 0) FROM c
)
SELECT CAST(step_index AS BIGINT) AS step_index, step, CAST(sessions AS BIGINT) AS sessions,
       CAST(step_rate AS DOUBLE) AS step_rate, sessions / nullif((SELECT n2 FROM c), 0) AS rate_from_view
FROM steps
