SELECT user_pseudo_id, ga_session_id, event_timestamp, event_name,
       timezone('America/Los_Angeles', event_timestamp) AS local_ts, local_date,
       local_date - CAST((dayofweek(local_date) + 6) % 7 AS INTEGER) AS local_week
FROM ev
