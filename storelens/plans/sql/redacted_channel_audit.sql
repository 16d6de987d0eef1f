counts AS (
  SELECT fe.source, fe.medium, count(*) AS session_cnt
  FROM progress p JOIN first_event fe USING (user_pseudo_id, ga_session_id)
  GROUP BY ALL
)
SELECT CASE WHEN source = '(data deleted)' OR medium = '(data deleted)' THEN 'redacted'
            WHEN source IS NULL OR medium IS NULL THEN 'null' ELSE 'kept' END AS status,
       CAST(count(*) AS BIGINT) AS channels, CAST(sum(session_cnt) AS BIGINT) AS sessions
FROM counts GROUP BY ALL
