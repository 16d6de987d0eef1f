STANDALONE
WITH pr AS (
  SELECT DISTINCT * FROM ga_events
  WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL
    AND list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value IS NOT NULL
),
flat AS (
  SELECT ecommerce.transaction_id AS transaction_id, user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
         event_timestamp, CAST(timezone('America/Los_Angeles', event_timestamp) AS DATE) AS local_date,
         ecommerce.purchase_revenue_in_usd AS revenue_usd, ecommerce.total_item_quantity AS item_quantity,
         traffic_source.source AS source, traffic_source.medium AS medium
  FROM pr WHERE ecommerce.transaction_id IS NOT NULL AND ecommerce.transaction_id != '(not set)'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY event_timestamp, revenue_usd DESC NULLS LAST,
           user_pseudo_id, ga_session_id, local_date, item_quantity NULLS FIRST, source NULLS FIRST, medium NULLS FIRST) AS k,
         count(*) OVER (PARTITION BY transaction_id) AS purchase_events
  FROM flat
)
SELECT transaction_id, user_pseudo_id, ga_session_id, event_timestamp AS first_purchase_ts, local_date, revenue_usd,
       item_quantity, CAST(purchase_events AS BIGINT) AS purchase_events, source, medium
FROM ranked
WHERE k = 1 AND local_date BETWEEN DATE '2020-11-01' AND DATE '2020-12-20'
