c AS (
  SELECT lt.landing_type, count(*) AS started_sessions, count(p.r2) AS view_sessions
  FROM progress p LEFT JOIN landing_typed lt USING (user_pseudo_id, ga_session_id) GROUP BY ALL
)
SELECT landing_type, CAST(started_sessions AS BIGINT) AS started_sessions, CAST(view_sessions AS BIGINT) AS view_sessions,
       ((2000 * view_sessions + started_sessions) // (2 * started_sessions)) / 1000.0::DOUBLE AS view_item_rate
FROM c
