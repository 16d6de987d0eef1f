s AS (
  SELECT count(*) FILTER (page_type = 'CATEGORY') AS cp,
         count(*) FILTER (page_type = 'CATEGORY' AND next_type = 'PRODUCT') AS dm
  FROM pages GROUP BY user_pseudo_id, ga_session_id
)
SELECT CAST(sum(cp) AS BIGINT) AS category_pages, CAST(sum(dm) AS BIGINT) AS direct_moves,
       sum(dm) / nullif(sum(cp), 0) AS move_rate,
       CAST(count(*) FILTER (cp > 0) AS BIGINT) AS category_sessions,
       CAST(count(*) FILTER (dm > 0) AS BIGINT) AS moving_sessions,
       count(*) FILTER (dm > 0) / nullif(count(*) FILTER (cp > 0), 0) AS session_rate
FROM s
