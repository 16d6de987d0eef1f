depth AS (SELECT user_pseudo_id, ga_session_id, count(*) AS d FROM page_rows GROUP BY ALL),
viewed AS (SELECT user_pseudo_id, ga_session_id, bool_or(event_name = 'view_item') AS v FROM ev GROUP BY ALL)
SELECT lt.normalized_landing_page, lt.landing_type, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (coalesce(depth.d, 0) <= 1) AS BIGINT) AS bounces,
       count(*) FILTER (coalesce(depth.d, 0) <= 1) / count(*) AS bounce_rate,
       CAST(count(*) FILTER (viewed.v) AS BIGINT) AS view_sessions
FROM landing_typed lt
LEFT JOIN depth USING (user_pseudo_id, ga_session_id)
JOIN viewed USING (user_pseudo_id, ga_session_id)
GROUP BY ALL
