STANDALONE
WITH x AS (SELECT DISTINCT * FROM sort_exposures WHERE lower(experiment_id) = 'plp_sort_2020q4'),
y AS (SELECT *, lower(trim(variant)) AS v FROM x),
u AS (
  SELECT user_pseudo_id,
         CASE WHEN count(DISTINCT v) >= 2 THEN 'both' WHEN count(DISTINCT v) = 1 THEN max(v) ELSE 'unassigned' END AS g
  FROM y GROUP BY 1
),
ex AS (
  SELECT user_pseudo_id, exposure_id, bool_or(epoch_us(logged_at) - epoch_us(exposed_at) > 3600000000) AS late
  FROM y GROUP BY ALL
),
per AS (SELECT g, count(*) AS exposures, count(*) FILTER (late) AS late_n FROM ex JOIN u USING (user_pseudo_id) GROUP BY g),
us AS (SELECT g, count(*) AS users FROM u GROUP BY g),
tot AS (SELECT coalesce(sum(users) FILTER (g = 'recommended'), 0) AS r, coalesce(sum(users) FILTER (g = 'popular'), 0) AS p FROM us)
SELECT us.g AS variant_group, CAST(users AS BIGINT) AS users, CAST(coalesce(exposures, 0) AS BIGINT) AS exposures,
       CAST(coalesce(late_n, 0) AS BIGINT) AS late_exposures,
       CASE WHEN r + p > 0 THEN ((r - (r + p) / 2.0) ^ 2 + (p - (r + p) / 2.0) ^ 2) / ((r + p) / 2.0) END AS srm_chi2
FROM us LEFT JOIN per USING (g) CROSS JOIN tot
