x AS (SELECT DISTINCT * FROM sort_exposures WHERE lower(experiment_id) = 'plp_sort_2020q4'),
y AS (SELECT user_pseudo_id, ga_session_id, exposed_at, lower(trim(variant)) AS variant FROM x WHERE variant IS NOT NULL),
single AS (SELECT user_pseudo_id FROM y GROUP BY ALL HAVING count(DISTINCT variant) = 1),
unit AS (
  SELECT * FROM (
    SELECT y.*, row_number() OVER (PARTITION BY user_pseudo_id ORDER BY exposed_at, ga_session_id, variant) AS k
    FROM y JOIN single USING (user_pseudo_id)) WHERE k = 1
),
a1 AS (SELECT user_pseudo_id, ga_session_id, min(rn) AS r1 FROM ev_all WHERE event_name = 'session_start' GROUP BY ALL),
a2 AS (
  SELECT a1.user_pseudo_id, a1.ga_session_id, min(e.rn) AS r2 FROM a1 LEFT JOIN ev_all e
    ON e.user_pseudo_id = a1.user_pseudo_id AND e.ga_session_id = a1.ga_session_id AND e.event_name = 'view_item' AND e.rn > a1.r1
  GROUP BY ALL
),
fe AS (SELECT user_pseudo_id, ga_session_id, device_category FROM ev_all WHERE rn = 1),
c AS (
  SELECT fe.device_category, unit.variant, count(*) AS n, count(a2.r2) AS x
  FROM unit JOIN a2 USING (user_pseudo_id, ga_session_id) JOIN fe USING (user_pseudo_id, ga_session_id) GROUP BY ALL
),
k AS (SELECT device_category, n AS n0, x AS x0 FROM c WHERE variant = 'recommended'),
m AS (
  SELECT c.*, k.n0, k.x0,
         CASE WHEN c.variant != 'recommended' THEN c.x / c.n - k.x0 / k.n0 END AS diff,
         (c.x + k.x0) / (c.n + k.n0) AS pooled
  FROM c LEFT JOIN k ON k.device_category IS NOT DISTINCT FROM c.device_category
)
SELECT device_category, variant, CAST(n AS BIGINT) AS users, CAST(x AS BIGINT) AS viewers, x / n AS view_rate, diff,
       diff / nullif(x0 / n0, 0) AS lift,
       CASE WHEN pooled * (1 - pooled) > 0 THEN diff / sqrt(pooled * (1 - pooled) * (1.0 / n + 1.0 / n0)) END AS z
FROM m
