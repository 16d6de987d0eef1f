s AS (SELECT landing_type, bool_or(page_type = 'PRODUCT') AS prod FROM pages GROUP BY user_pseudo_id, ga_session_id, landing_type)
SELECT landing_type, CAST(count(*) AS BIGINT) AS sessions, CAST(count(*) FILTER (prod) AS BIGINT) AS reached,
       count(*) FILTER (prod) / count(*) AS reach_rate
FROM s GROUP BY ALL
