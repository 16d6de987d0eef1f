SELECT landing_type, CAST(count(*) AS BIGINT) AS sessions, count(*) / sum(count(*)) OVER () AS share
FROM landing_typed GROUP BY ALL
