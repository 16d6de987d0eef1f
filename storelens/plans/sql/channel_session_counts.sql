SELECT fe.source, fe.medium,
       CAST(count(*) AS BIGINT) AS session_cnt,
       CAST(count(p.r2) AS BIGINT) AS view_cnt
FROM progress p JOIN first_event fe USING (user_pseudo_id, ga_session_id)
GROUP BY ALL
