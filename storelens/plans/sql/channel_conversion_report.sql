counts AS (
  SELECT fe.source, fe.medium, count(*) AS session_cnt, count(p.r2) AS view_cnt
  FROM progress p JOIN first_event fe USING (user_pseudo_id, ga_session_id)
  GROUP BY ALL
)
SELECT CASE WHEN source = 'shop.example.com' THEN 'Self-Referral' ELSE source END AS trim_source,
       source, medium,
       CAST(session_cnt AS BIGINT) AS session_cnt,
       CAST(view_cnt AS BIGINT) AS view_cnt,
       ((2000 * view_cnt + session_cnt) // (2 * session_cnt)) / 1000.0::DOUBLE AS conversion_rate
FROM counts
WHERE source != '(data deleted)' AND medium != '(data deleted)' AND session_cnt >= 100
ORDER BY conversion_rate DESC NULLS LAST, source, medium
