started AS (
  SELECT CAST(date_trunc('week', e.local_date) AS DATE) AS week, l.landing_type, f.source, f.medium, f.device_category,
    p.r2 IS NOT NULL AS viewed
  FROM progress p
  JOIN ev e ON e.user_pseudo_id = p.user_pseudo_id AND e.ga_session_id = p.ga_session_id AND e.rn = p.r1
  JOIN (SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY rn) = 1) f
    ON f.user_pseudo_id = p.user_pseudo_id AND f.ga_session_id = p.ga_session_id
  LEFT JOIN landing_typed l ON l.user_pseudo_id = p.user_pseudo_id AND l.ga_session_id = p.ga_session_id
),
segments AS (
  SELECT 'landing' AS dimension, week, landing_type, NULL AS source, NULL AS medium, NULL AS device_category, count(*) AS n, count(*) FILTER (viewed) AS v
  FROM started GROUP BY week, landing_type
  UNION ALL
  SELECT 'channel', week, NULL, source, medium, NULL, count(*), count(*) FILTER (viewed) FROM started GROUP BY week, source, medium
  UNION ALL
  SELECT 'device', week, NULL, NULL, NULL, device_category, count(*), count(*) FILTER (viewed) FROM started GROUP BY week, device_category
),
weeks AS (SELECT week, count(*) AS n, count(*) FILTER (viewed) / count(*) AS rate FROM started GROUP BY week),
wanted AS (
  SELECT DISTINCT dimension, w.week, landing_type, source, medium, device_category, w.n AS n1, w.rate AS r1, b.n AS n0, b.rate AS r0
  FROM segments s JOIN weeks w ON s.week IN (w.week, w.week - 7) JOIN weeks b ON b.week = w.week - 7
),
rated AS (
  SELECT w.*, coalesce(a.n, 0) / w.n1 AS share, coalesce(b.n, 0) / w.n0 AS share0,
    coalesce(a.v / a.n, b.v / b.n) AS rate, coalesce(b.v / b.n, a.v / a.n) AS rate0
  FROM wanted w
  LEFT JOIN segments a ON a.dimension = w.dimension AND a.week = w.week AND a.landing_type IS NOT DISTINCT FROM w.landing_type
    AND a.source IS NOT DISTINCT FROM w.source AND a.medium IS NOT DISTINCT FROM w.medium AND a.device_category IS NOT DISTINCT FROM w.device_category
  LEFT JOIN segments b ON b.dimension = w.dimension AND b.week = w.week - 7 AND b.landing_type IS NOT DISTINCT FROM w.landing_type
    AND b.source IS NOT DISTINCT FROM w.source AND b.medium IS NOT DISTINCT FROM w.medium AND b.device_category IS NOT DISTINCT FROM w.device_category
)
SELECT dimension, week, landing_type, source, medium, device_category, share, share0, rate, rate0,
  (share - share0) * ((rate + rate0) - (r1 + r0)) / 2 AS mix_effect,
  (rate - rate0) * (share + share0) / 2 AS rate_effect
FROM rated
