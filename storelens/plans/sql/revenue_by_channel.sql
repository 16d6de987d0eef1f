STANDALONE
WITH pr AS (
  SELECT DISTINCT * FROM ga_events
  WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL
    AND list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value IS NOT NULL
),
flat AS (
  SELECT ecommerce.transaction_id AS tid, user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid, event_timestamp,
         CAST(timezone('America/Los_Angeles', event_timestamp) AS DATE) AS local_date,
         ecommerce.purchase_revenue_in_usd AS revenue_usd, ecommerce.total_item_quantity AS q,
         traffic_source.source AS source, traffic_source.medium AS medium
  FROM pr WHERE ecommerce.transaction_id IS NOT NULL AND ecommerce.transaction_id != '(not set)'
),
tx AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tid ORDER BY event_timestamp, revenue_usd DESC NULLS LAST, user_pseudo_id, sid,
                                 local_date, q NULLS FIRST, source NULLS FIRST, medium NULLS FIRST) AS k
    FROM flat) WHERE k = 1 AND local_date BETWEEN DATE '2020-11-01' AND DATE '2020-12-20'
)
SELECT source, medium, CAST(count(*) AS BIGINT) AS transactions, sum(revenue_usd) AS revenue_usd,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS purchasers, sum(revenue_usd) / count(*) AS revenue_per_transaction
FROM tx GROUP BY ALL
