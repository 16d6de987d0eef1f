entries AS (
  SELECT user_pseudo_id, ga_session_id, event_timestamp, batch_event_index, event_name, item
  FROM (SELECT user_pseudo_id, event_timestamp, batch_event_index, event_name,
          list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id, unnest(items) AS item
        FROM keyed
        WHERE event_name IN ('view_item_list', 'view_item')
          AND event_timestamp >= TIMESTAMPTZ '2020-11-01 07:00:00+00' AND event_timestamp < TIMESTAMPTZ '2020-12-21 08:00:00+00')
  WHERE item.item_id IS NOT NULL AND item.item_id <> '(not set)'
),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY user_pseudo_id, ga_session_id, item.item_id
                               ORDER BY event_timestamp, batch_event_index NULLS LAST, event_name) AS k
  FROM entries
),
moments AS (SELECT DISTINCT user_pseudo_id, ga_session_id, item.item_id AS item_id, k, event_name FROM ranked),
shown AS (
  SELECT r.item.item_id AS item_id, r.item.item_list_name AS item_list_name, r.item.item_list_index AS place,
    coalesce(m.event_name = 'view_item', false) AS opened
  FROM ranked r LEFT JOIN moments m ON m.user_pseudo_id = r.user_pseudo_id AND m.ga_session_id = r.ga_session_id
    AND m.item_id = r.item.item_id AND m.k = r.k + 1
  WHERE r.event_name = 'view_item_list'
),
expected AS (SELECT *, avg(CAST(opened AS INT)) OVER (PARTITION BY place) AS usual FROM shown),
products AS (
  SELECT item_list_name, item_id, count(*) AS impressions, count(*) FILTER (opened) AS opened, sum(usual) AS expected_opens
  FROM expected WHERE item_id IN (SELECT item_id FROM product_catalog WHERE is_active) GROUP BY ALL
)
SELECT item_list_name, item_id,
  row_number() OVER (PARTITION BY item_list_name ORDER BY round((opened + 1) / (expected_opens + 1), 9) DESC, item_id) AS rank,
  impressions, opened, expected_opens, (opened + 1) / (expected_opens + 1) AS appeal
FROM products
