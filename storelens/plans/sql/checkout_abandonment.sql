b AS (SELECT user_pseudo_id, ga_session_id, min(rn) AS rb FROM ev WHERE event_name = 'begin_checkout' GROUP BY ALL),
c AS (
  SELECT b.user_pseudo_id, b.ga_session_id, bool_or(e.event_name = 'purchase' AND e.rn > b.rb) AS done
  FROM b JOIN ev e USING (user_pseudo_id, ga_session_id) GROUP BY ALL
)
SELECT fe.device_category, CAST(count(*) AS BIGINT) AS checkout_sessions, CAST(count(*) FILTER (done) AS BIGINT) AS completed,
       CAST(count(*) - count(*) FILTER (done) AS BIGINT) AS abandoned,
       (count(*) - count(*) FILTER (done)) / count(*) AS abandonment_rate
FROM c JOIN first_event fe USING (user_pseudo_id, ga_session_id) GROUP BY ALL
