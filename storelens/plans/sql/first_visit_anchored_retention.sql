days AS (SELECT DISTINCT user_pseudo_id, ga_session_id, local_date FROM ev WHERE event_name = 'session_start'),
anchor AS (SELECT user_pseudo_id, min(local_date) AS a FROM days GROUP BY ALL),
tagged AS (
  SELECT d.*, an.a, an.a - CAST((dayofweek(an.a) + 6) % 7 AS INTEGER) AS cohort,
         CAST(floor((d.local_date - an.a) / 7) AS BIGINT) AS period
  FROM days d JOIN anchor an USING (user_pseudo_id)
),
cells AS (
  SELECT cohort, period, count(DISTINCT user_pseudo_id) AS retained_users,
         count(DISTINCT {'u': user_pseudo_id, 's': ga_session_id}) AS sessions
  FROM tagged GROUP BY ALL
),
coh AS (
  SELECT a - CAST((dayofweek(a) + 6) % 7 AS INTEGER) AS cohort, count(*) AS cohort_users, min(a) AS first_a, max(a) AS last_a
  FROM anchor GROUP BY ALL
),
grid AS (
  SELECT cohort, cohort_users, last_a,
         CAST(unnest(range(0, CAST(floor((DATE '2020-12-20' - first_a) / 7) AS BIGINT) + 1)) AS BIGINT) AS period
  FROM coh
)
SELECT g.cohort, g.period, CAST(g.cohort_users AS BIGINT) AS cohort_users,
       CAST(coalesce(c.retained_users, 0) AS BIGINT) AS retained_users, CAST(coalesce(c.sessions, 0) AS BIGINT) AS sessions,
       coalesce(c.retained_users, 0) / g.cohort_users AS retention_rate,
       g.last_a + CAST(g.period * 7 + 6 AS INTEGER) <= DATE '2020-12-20' AS is_complete
FROM grid g LEFT JOIN cells c USING (cohort, period)
