SELECT CAST(isodow(timezone('America/Los_Angeles', event_timestamp)) AS BIGINT) AS weekday,
       CAST(hour(timezone('America/Los_Angeles', event_timestamp)) AS BIGINT) AS hour,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (event_name = 'session_start') AS BIGINT) AS session_starts,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS users
FROM ev GROUP BY ALL
