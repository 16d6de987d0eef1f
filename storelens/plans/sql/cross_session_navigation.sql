visits AS (
  SELECT user_pseudo_id, ga_session_id,
    min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts
  FROM ev WHERE event_name = 'page_view' AND page_location IS NOT NULL GROUP BY ALL
),
ends AS (
  SELECT user_pseudo_id, ga_session_id, any_value(landing_type) AS landing_type,
    any_value(page_type) FILTER (position = depth) AS last_type, bool_or(page_type = 'PRODUCT') AS found
  FROM pages GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_pseudo_id ORDER BY first_ts, ga_session_id) AS k
  FROM visits JOIN ends USING (user_pseudo_id, ga_session_id)
),
moves AS (
  SELECT a.last_type,
    EXISTS (SELECT 1 FROM numbered e WHERE e.user_pseudo_id = a.user_pseudo_id AND e.k <= a.k AND e.found) AS found_before,
    coalesce(b.landing_type, '(no return)') AS next_landing,
    coalesce(b.found, false) AS next_found,
    (epoch_us(b.first_ts) - epoch_us(a.last_ts)) / 3600000000.0 AS gap
  FROM numbered a LEFT JOIN numbered b ON b.user_pseudo_id = a.user_pseudo_id AND b.k = a.k + 1
)
SELECT last_type, found_before, next_landing, count(*) AS sessions,
  count(*) / sum(count(*)) OVER (PARTITION BY last_type, found_before) AS share,
  count(*) FILTER (next_found) AS next_product_sessions,
  quantile_disc(gap, 0.5) AS median_gap_hours
FROM moves GROUP BY last_type, found_before, next_landing
