seg AS (
  SELECT p.*, fe.source, fe.medium, fe.device_category, fe.operating_system
  FROM progress p JOIN first_event fe USING (user_pseudo_id, ga_session_id)
),
c AS (
  SELECT 'channel' AS dimension, source, medium, NULL::VARCHAR AS device_category, NULL::VARCHAR AS operating_system,
         count(r1) AS n1, count(r2) AS n2, count(r3) AS n3, count(r4) AS n4 FROM seg GROUP BY source, medium
  UNION ALL
  SELECT 'device', NULL, NULL, device_category, NULL, count(r1), count(r2), count(r3), count(r4) FROM seg GROUP BY device_category
  UNION ALL
  SELECT 'os', NULL, NULL, NULL, operating_system, count(r1), count(r2), count(r3), count(r4) FROM seg GROUP BY operating_system
),
steps AS (
  SELECT *, 1 AS step_index, 'session_start' AS step, n1 AS sessions, NULL::DOUBLE AS step_rate FROM c
  UNION ALL SELECT *, 2, 'view_item', n2, n2 / nullif(n1, 0) FROM c
  UNION ALL SELECT *, 3, 'add_to_cart', n3, n3 / nullif(n2, 0) FROM c
  UNION ALL SELECT *, 4, 'purchase', n4, n4 / nullif(n3, 0) FROM c
)
SELECT dimension, source, medium, device_category, operating_system, CAST(step_index AS BIGINT) AS step_index, step,
       CAST(sessions AS BIGINT) AS sessions, CAST(step_rate AS DOUBLE) AS step_rate, sessions / nullif(n1, 0) AS overall_rate
FROM steps
