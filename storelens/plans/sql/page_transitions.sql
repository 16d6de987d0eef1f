c AS (SELECT landing_type, page_type AS from_type, next_type AS to_type, count(*) AS moves FROM pages GROUP BY ALL)
SELECT landing_type, from_type, to_type, CAST(moves AS BIGINT) AS moves,
       moves / sum(moves) OVER (PARTITION BY landing_type, from_type) AS share
FROM c
