s AS (SELECT fe.source, fe.medium, fe.device_category, fe.operating_system, p.r2 IS NOT NULL AS viewed
      FROM progress p JOIN first_event fe USING (user_pseudo_id, ga_session_id)),
-- Every session twice per dimension: its segment and its stratum as text, NULLs kept apart from words.
d AS (
  SELECT 'channel' AS dimension, source, medium, NULL AS device_category, NULL AS operating_system, viewed,
         to_json([device_category, operating_system]) AS stratum FROM s
  UNION ALL SELECT 'device', NULL, NULL, device_category, NULL, viewed, to_json([source, medium, operating_system]) FROM s
  UNION ALL SELECT 'os', NULL, NULL, NULL, operating_system, viewed, to_json([source, medium, device_category]) FROM s
),
strata AS (SELECT dimension, stratum, count(*) AS n, count(*) FILTER (viewed) AS v FROM d GROUP BY ALL),
cells AS (
  SELECT dimension, source, medium, device_category, operating_system, stratum,
         CAST(count(*) FILTER (viewed) AS DOUBLE) AS a, CAST(count(*) FILTER (NOT viewed) AS DOUBLE) AS b
  FROM d GROUP BY ALL
),
t AS (SELECT cells.*, n, v - a AS c, n - v - b AS d FROM cells JOIN strata USING (dimension, stratum))
SELECT dimension, source, medium, device_category, operating_system,
       CAST(sum(a + b) AS BIGINT) AS sessions, sum(a) / sum(a + b) AS view_rate,
       CAST(coalesce(sum(a + b) FILTER (c + d > 0), 0) AS BIGINT) AS compared_sessions,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio,
       pow(sum(a - (a + b) * (a + c) / n), 2)
         / nullif(sum(CASE WHEN n > 1 THEN (a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1.0)) ELSE 0 END), 0) AS chi2
FROM t GROUP BY ALL
