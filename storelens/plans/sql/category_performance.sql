STANDALONE
WITH k AS (
  SELECT DISTINCT * FROM ga_events
  WHERE user_pseudo_id IS NOT NULL
    AND list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value IS NOT NULL
    AND event_timestamp >= TIMESTAMPTZ '2020-11-01 07:00:00+00' AND event_timestamp < TIMESTAMPTZ '2020-12-21 08:00:00+00'
    AND event_name IN ('view_item_list', 'view_item', 'add_to_cart', 'purchase')
),
f AS (
  SELECT event_name, event_timestamp, items, ecommerce.transaction_id AS tid, ecommerce.purchase_revenue_in_usd AS rev,
         coalesce(event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL
                  AND ecommerce.transaction_id != '(not set)', FALSE) AS collapse
  FROM k
),
firsts AS (
  SELECT items FROM (
    SELECT *, row_number() OVER (PARTITION BY tid ORDER BY event_timestamp, rev DESC NULLS LAST, items) AS r
    FROM f WHERE collapse) WHERE r = 1
),
rows_ AS (SELECT event_name, items FROM f WHERE NOT collapse UNION ALL SELECT 'purchase', items FROM firsts),
e AS (SELECT event_name, unnest(items) AS it FROM rows_),
agg AS (
  SELECT it.item_id AS item_id,
         count(*) FILTER (event_name = 'view_item_list') AS list_impressions,
         count(*) FILTER (event_name = 'view_item') AS views,
         coalesce(sum(it.quantity) FILTER (event_name = 'add_to_cart'), 0) AS cart_adds,
         coalesce(sum(it.quantity) FILTER (event_name = 'purchase'), 0) AS purchased_quantity,
         coalesce(sum(it.price_in_usd * it.quantity) FILTER (event_name = 'purchase'), 0.0) AS item_revenue_usd
  FROM e WHERE it.item_id IS NOT NULL AND it.item_id != '(not set)' GROUP BY 1
),
items_ AS (
  SELECT a.*, c.item_category FROM agg a LEFT JOIN product_catalog c USING (item_id)
)
SELECT coalesce(item_category, '(unknown)') AS category, CAST(count(*) AS BIGINT) AS items, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(cart_adds) AS BIGINT) AS cart_adds, CAST(sum(purchased_quantity) AS BIGINT) AS purchased_quantity,
       CAST(sum(item_revenue_usd) AS DOUBLE) AS item_revenue_usd, sum(cart_adds) / nullif(sum(views), 0) AS view_to_cart_rate
FROM items_ GROUP BY 1
