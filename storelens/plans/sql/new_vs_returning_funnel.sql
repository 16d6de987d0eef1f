g AS (
  SELECT user_pseudo_id, ga_session_id, ga_session_number FROM (
    SELECT *, row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY rn) AS k
    FROM ev WHERE ga_session_number IS NOT NULL) WHERE k = 1
),
c AS (
  SELECT CASE WHEN g.ga_session_number IS NULL THEN 'unknown' WHEN g.ga_session_number = 1 THEN 'new' ELSE 'returning' END
           AS visitor_type,
         count(r1) AS n1, count(r2) AS n2, count(r3) AS n3, count(r4) AS n4
  FROM progress p LEFT JOIN g USING (user_pseudo_id, ga_session_id) GROUP BY ALL
),
steps AS (
  SELECT visitor_type, 1 AS step_index, 'session_start' AS step, n1 AS sessions, NULL::DOUBLE AS step_rate, n1 AS base FROM c
  UNION ALL SELECT visitor_type, 2, 'view_item', n2, n2 / nullif(n1, 0), n1 FROM c
  UNION ALL SELECT visitor_type, 3, 'add_to_cart', n3, n3 / nullif(n2, 0), n1 FROM c
  UNION ALL SELECT visitor_type, 4, 'purchase', n4, n4 / nullif(n3, 0), n1 FROM c
)
SELECT visitor_type, CAST(step_index AS BIGINT) AS step_index, step, CAST(sessions AS BIGINT) AS sessions,
       CAST(step_rate AS DOUBLE) AS step_rate, sessions / nullif(base, 0) AS overall_rate
FROM steps
