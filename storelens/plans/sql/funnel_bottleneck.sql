seg AS (
  SELECT fe.device_category AS segment, p.r1, p.r2, p.r3, p.r4 FROM progress p JOIN first_event fe USING (user_pseudo_id, ga_session_id)
  UNION ALL SELECT '(all)', r1, r2, r3, r4 FROM progress
),
c AS (SELECT segment, count(r1) AS n1, count(r2) AS n2, count(r3) AS n3, count(r4) AS n4 FROM seg GROUP BY ALL),
steps AS (
  SELECT segment, 2 AS step_index, 'view_item' AS step, n2 AS sessions, n1 - n2 AS lost, n2 / nullif(n1, 0) AS step_rate FROM c
  UNION ALL SELECT segment, 3, 'add_to_cart', n3, n2 - n3, n3 / nullif(n2, 0) FROM c
  UNION ALL SELECT segment, 4, 'purchase', n4, n3 - n4, n4 / nullif(n3, 0) FROM c
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY segment ORDER BY step_rate NULLS LAST, step_index) AS k FROM steps
)
SELECT segment AS device_category, CAST(step_index AS BIGINT) AS step_index, step, CAST(sessions AS BIGINT) AS sessions,
       CAST(lost AS BIGINT) AS lost, CAST(step_rate AS DOUBLE) AS step_rate, (k = 1 AND step_rate IS NOT NULL) AS is_bottleneck
FROM ranked
