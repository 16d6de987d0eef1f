STANDALONE
WITH g AS (SELECT *, count(*) AS copies FROM ga_events GROUP BY ALL),
r AS (
  SELECT event_date, copies, user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         event_name = 'session_start' AS is_start,
         CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS shard_day,
         CAST(timezone('America/Los_Angeles', event_timestamp) AS DATE) AS local_day
  FROM g
),
per AS (
  SELECT event_date, sum(copies) AS rows_, sum(copies) - count(*) AS repeat_rows,
         coalesce(sum(copies) FILTER (user_pseudo_id IS NULL), 0) AS missing_user,
         coalesce(sum(copies) FILTER (sid IS NULL), 0) AS missing_session_id,
         coalesce(sum(copies) FILTER (shard_day > local_day), 0) AS late_rows,
         coalesce(sum(copies) FILTER (shard_day < local_day), 0) AS early_rows
  FROM r GROUP BY ALL
),
ss AS (SELECT user_pseudo_id, sid, bool_or(is_start) AS any_start FROM r WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL GROUP BY ALL),
sh AS (SELECT DISTINCT event_date, user_pseudo_id, sid FROM r WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL),
m AS (SELECT event_date, count(*) FILTER (NOT any_start) AS n FROM sh JOIN ss USING (user_pseudo_id, sid) GROUP BY ALL)
SELECT per.event_date, CAST(rows_ AS BIGINT) AS rows, CAST(repeat_rows AS BIGINT) AS repeat_rows,
       CAST(missing_user AS BIGINT) AS missing_user, CAST(missing_session_id AS BIGINT) AS missing_session_id,
       CAST(late_rows AS BIGINT) AS late_rows, CAST(early_rows AS BIGINT) AS early_rows,
       CAST(coalesce(m.n, 0) AS BIGINT) AS missing_start_sessions
FROM per LEFT JOIN m USING (event_date)
