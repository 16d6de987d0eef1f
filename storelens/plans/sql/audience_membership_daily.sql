STANDALONE
WITH d AS (SELECT DISTINCT * FROM ga_users),
daily AS (
  SELECT user_pseudo_id, CAST(strptime(last_updated_date, '%Y%m%d') AS DATE) AS snapshot_date, audiences FROM (
    SELECT *, row_number() OVER (
             PARTITION BY user_pseudo_id, last_updated_date
             ORDER BY user_info.last_active_timestamp_micros DESC NULLS LAST, user_id NULLS LAST, device.language NULLS LAST,
                      audiences) AS k
    FROM d) WHERE k = 1
),
e AS (SELECT user_pseudo_id, snapshot_date, unnest(audiences) AS a FROM daily)
SELECT snapshot_date, a.id AS audience_id, min(a.name) AS audience_name,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS members,
       CAST(count(DISTINCT user_pseudo_id) FILTER (
         CAST(timezone('America/Los_Angeles', make_timestamptz(a.membership_start_timestamp_micros)) AS DATE) = snapshot_date)
         AS BIGINT) AS new_members
FROM e GROUP BY ALL
