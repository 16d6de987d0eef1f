STANDALONE
WITH r AS (SELECT row_number() OVER () AS rid, event_name, event_params FROM ga_events),
e AS (SELECT rid, event_name, unnest(event_params) AS p FROM r),
t AS (
  SELECT rid, event_name, p.key AS key,
         (p.value.string_value IS NOT NULL)::INT + (p.value.int_value IS NOT NULL)::INT
         + (p.value.float_value IS NOT NULL)::INT + (p.value.double_value IS NOT NULL)::INT AS n, p
  FROM e
)
SELECT event_name, key,
       CASE WHEN n = 0 THEN 'none' WHEN n > 1 THEN 'mixed'
            WHEN p.value.string_value IS NOT NULL THEN 'string_value' WHEN p.value.int_value IS NOT NULL THEN 'int_value'
            WHEN p.value.float_value IS NOT NULL THEN 'float_value' ELSE 'double_value' END AS value_type,
       CAST(count(*) AS BIGINT) AS entries, CAST(count(DISTINCT rid) AS BIGINT) AS rows
FROM t GROUP BY ALL
