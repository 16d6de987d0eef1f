op AS (
  SELECT landing_type, string_agg(page_type, ' > ' ORDER BY position) AS path
  FROM pages WHERE position <= 5 GROUP BY user_pseudo_id, ga_session_id, landing_type
),
c AS (SELECT landing_type, path, count(*) AS sessions FROM op GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY landing_type ORDER BY sessions DESC, path COLLATE "C") AS rank,
         sessions / sum(sessions) OVER (PARTITION BY landing_type) AS share
  FROM c
)
SELECT landing_type, CAST(rank AS BIGINT) AS rank, path, CAST(sessions AS BIGINT) AS sessions, share FROM r WHERE rank <= 10
