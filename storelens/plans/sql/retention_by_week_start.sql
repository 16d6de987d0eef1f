weekdays AS (SELECT unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS week_start, unnest(range(7)) AS first),
st AS (SELECT DISTINCT week_start, first, user_pseudo_id, ga_session_id,
              local_date - CAST((isodow(local_date) - 1 - first + 7) % 7 AS INTEGER) AS week
       FROM ev, weekdays WHERE event_name = 'session_start'),
coh AS (SELECT week_start, first, user_pseudo_id, min(week) AS cohort FROM st GROUP BY ALL),
cells AS (
  SELECT week_start, cohort, CAST((week - cohort) / 7 AS BIGINT) AS period, count(DISTINCT st.user_pseudo_id) AS retained_users,
         count(*) AS sessions
  FROM st JOIN coh USING (week_start, user_pseudo_id) GROUP BY ALL
),
sizes AS (SELECT week_start, first, cohort, count(*) AS cohort_users FROM coh GROUP BY ALL),
grid AS (
  SELECT week_start, cohort, cohort_users,
         CAST(unnest(range(0, CAST(floor((DATE '2020-12-20' - cohort) / 7) AS BIGINT) + 1)) AS BIGINT) AS period
  FROM sizes
)
SELECT g.week_start, g.cohort, g.period, CAST(g.cohort_users AS BIGINT) AS cohort_users,
       CAST(coalesce(c.retained_users, 0) AS BIGINT) AS retained_users, CAST(coalesce(c.sessions, 0) AS BIGINT) AS sessions,
       coalesce(c.retained_users, 0) / g.cohort_users AS retention_rate,
       g.cohort + CAST(g.period * 7 + 6 AS INTEGER) <= DATE '2020-12-20' AS is_complete
FROM grid g LEFT JOIN cells c USING (week_start, cohort, period)
