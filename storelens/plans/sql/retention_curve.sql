st AS (SELECT DISTINCT user_pseudo_id, ga_session_id, local_date - CAST((dayofweek(local_date) + 6) % 7 AS INTEGER) AS week
       FROM ev WHERE event_name = 'session_start'),
coh AS (SELECT user_pseudo_id, min(week) AS cohort FROM st GROUP BY ALL),
cells AS (
  SELECT cohort, CAST((week - cohort) / 7 AS BIGINT) AS period, count(DISTINCT st.user_pseudo_id) AS retained_users
  FROM st JOIN coh USING (user_pseudo_id) GROUP BY ALL
),
sizes AS (SELECT cohort, count(*) AS cohort_users FROM coh GROUP BY ALL),
grid AS (
  SELECT cohort, cohort_users, CAST(unnest(range(0, CAST((DATE '2020-12-14' - cohort) / 7 AS BIGINT) + 1)) AS BIGINT) AS period
  FROM sizes
),
full_grid AS (
  SELECT g.*, coalesce(c.retained_users, 0) AS retained_users
  FROM grid g LEFT JOIN cells c USING (cohort, period)
  WHERE g.cohort + CAST(g.period * 7 + 6 AS INTEGER) <= DATE '2020-12-20'
)
SELECT period, CAST(sum(cohort_users) AS BIGINT) AS cohort_users, CAST(sum(retained_users) AS BIGINT) AS retained_users,
       sum(retained_users) / sum(cohort_users) AS retention_rate
FROM full_grid GROUP BY period
