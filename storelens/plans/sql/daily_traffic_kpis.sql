STANDALONE
WITH ev AS (
  SELECT user_pseudo_id, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         event_name, event_timestamp, CAST(timezone('America/Los_Angeles', event_timestamp) AS DATE) AS local_date,
         ecommerce.transaction_id AS tid, ecommerce.purchase_revenue_in_usd AS rev
  FROM (SELECT DISTINCT * FROM ga_events
        WHERE event_timestamp >= TIMESTAMPTZ '2020-11-01 07:00:00+00' AND event_timestamp < TIMESTAMPTZ '2020-12-21 08:00:00+00')
  WHERE user_pseudo_id IS NOT NULL
),
k AS (SELECT * FROM ev WHERE sid IS NOT NULL),
d AS (
  SELECT local_date, count(DISTINCT user_pseudo_id) AS users, count(DISTINCT {'u': user_pseudo_id, 's': sid}) AS sessions,
         count(DISTINCT {'u': user_pseudo_id, 's': sid}) FILTER (event_name = 'session_start') AS started_sessions,
         count(DISTINCT {'u': user_pseudo_id, 's': sid}) FILTER (event_name = 'view_item') AS view_sessions,
         count(DISTINCT {'u': user_pseudo_id, 's': sid}) FILTER (event_name = 'purchase') AS purchase_sessions
  FROM k GROUP BY ALL
),
t AS (
  SELECT local_date, count(*) AS transactions, sum(rev) AS revenue_usd FROM (
    SELECT *, row_number() OVER (PARTITION BY tid ORDER BY event_timestamp, rev DESC NULLS LAST, local_date) AS r
    FROM k WHERE event_name = 'purchase' AND tid IS NOT NULL AND tid != '(not set)') WHERE r = 1 GROUP BY ALL
)
SELECT d.local_date, CAST(users AS BIGINT) AS users, CAST(sessions AS BIGINT) AS sessions,
       CAST(started_sessions AS BIGINT) AS started_sessions, CAST(view_sessions AS BIGINT) AS view_sessions,
       CAST(purchase_sessions AS BIGINT) AS purchase_sessions, CAST(coalesce(t.transactions, 0) AS BIGINT) AS transactions,
       coalesce(t.revenue_usd, 0.0) AS revenue_usd
FROM d LEFT JOIN t USING (local_date)
