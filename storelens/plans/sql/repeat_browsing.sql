SELECT landing_type, page_type, CAST(count(*) AS BIGINT) AS moves,
       CAST(count(*) FILTER (page_type = next_type) AS BIGINT) AS repeats,
       count(*) FILTER (page_type = next_type) / count(*) AS repeat_share
FROM pages WHERE next_type != '(exit)' GROUP BY ALL
