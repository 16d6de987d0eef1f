STANDALONE
WITH d AS (SELECT DISTINCT * FROM ga_events WHERE user_pseudo_id IS NOT NULL)
SELECT user_pseudo_id, event_timestamp, event_name, batch_event_index,
       CAST(sum(CASE WHEN event_name = 'session_start' THEN 1 ELSE 0 END) OVER (
         PARTITION BY user_pseudo_id
         ORDER BY event_timestamp, event_name != 'session_start', batch_event_index NULLS LAST, event_name
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_index
FROM d
