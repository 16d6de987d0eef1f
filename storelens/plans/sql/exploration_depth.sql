c AS (SELECT landing_type, depth, count(*) AS sessions FROM pages WHERE position = 1 GROUP BY ALL)
SELECT landing_type, depth, CAST(sessions AS BIGINT) AS sessions,
       sessions / sum(sessions) OVER (PARTITION BY landing_type) AS share
FROM c
