SELECT fe.country, CAST(count(*) AS BIGINT) AS sessions, CAST(count(p.r2) AS BIGINT) AS view_sessions,
       CAST(count(p.r4) AS BIGINT) AS purchase_sessions,
       count(p.r2) / count(*) AS view_rate, count(p.r4) / count(*) AS purchase_rate
FROM progress p JOIN first_event fe USING (user_pseudo_id, ga_session_id)
GROUP BY ALL
