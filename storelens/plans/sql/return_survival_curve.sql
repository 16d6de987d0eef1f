starts AS (SELECT user_pseudo_id, ga_session_id, min(event_timestamp) AS started, min(local_date) AS day
           FROM ev WHERE event_name = 'session_start' GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY user_pseudo_id ORDER BY started, ga_session_id) AS k FROM starts),
spells AS (
  SELECT coalesce(b.day, DATE '2020-12-20') - a.day AS days, b.day IS NOT NULL AS returned
  FROM placed a LEFT JOIN placed b ON b.user_pseudo_id = a.user_pseudo_id AND b.k = 2
  WHERE a.k = 1
),
counts AS (
  SELECT day, (SELECT count(*) FROM spells WHERE days >= day) AS at_risk,
         (SELECT count(*) FROM spells WHERE days = day AND returned) AS returned,
         (SELECT count(*) FROM spells WHERE days = day AND NOT returned) AS unfinished
  FROM (SELECT unnest(range(0, (SELECT max(days) FROM spells) + 1)) AS day)
)
SELECT CAST(day AS BIGINT) AS day, at_risk, returned, unfinished,
       product(1 - returned / at_risk) OVER (ORDER BY day) AS not_returned
FROM counts
