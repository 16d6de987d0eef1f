c AS (
  SELECT landing_type,
    CASE WHEN next_type IN ('HOME', 'CATEGORY') THEN 'return' WHEN next_type = 'PRODUCT' THEN 'product'
         WHEN next_type = '(exit)' THEN 'exit' ELSE 'other' END AS outcome, count(*) AS pages
  FROM pages WHERE page_type = 'CATEGORY' GROUP BY ALL
)
SELECT landing_type, outcome, CAST(pages AS BIGINT) AS pages, pages / sum(pages) OVER (PARTITION BY landing_type) AS share
FROM c
