s AS (
  SELECT landing_type, max(depth) AS depth, bool_or(page_type = 'PRODUCT') AS prod,
         max(CASE WHEN next_type = '(exit)' THEN page_type END) AS last_type
  FROM pages GROUP BY user_pseudo_id, ga_session_id, landing_type
)
SELECT landing_type, last_type,
       CASE WHEN prod THEN 'reached_product' WHEN depth = 1 THEN 'bounce' ELSE 'browsed_without_product' END AS exit_kind,
       CAST(count(*) AS BIGINT) AS sessions
FROM s GROUP BY ALL
