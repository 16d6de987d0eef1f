STANDALONE
WITH d AS (SELECT DISTINCT * FROM ga_users),
daily AS (
  SELECT user_pseudo_id, CAST(strptime(last_updated_date, '%Y%m%d') AS DATE) AS snapshot_date, user_id,
         device.category AS device_category, device.language AS language, geo.country AS country
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY user_pseudo_id, last_updated_date
             ORDER BY user_info.last_active_timestamp_micros DESC NULLS LAST, user_id NULLS LAST, device.language NULLS LAST,
                      device.category NULLS FIRST, geo.country NULLS FIRST) AS k
    FROM d) WHERE k = 1
),
flagged AS (
  SELECT *, lag(snapshot_date) OVER w IS NULL
            OR NOT (user_id IS NOT DISTINCT FROM lag(user_id) OVER w
                    AND device_category IS NOT DISTINCT FROM lag(device_category) OVER w
                    AND language IS NOT DISTINCT FROM lag(language) OVER w
                    AND country IS NOT DISTINCT FROM lag(country) OVER w) AS is_new
  FROM daily WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY snapshot_date)
),
v AS (SELECT * FROM flagged WHERE is_new)
SELECT user_pseudo_id, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY user_pseudo_id ORDER BY snapshot_date) AS valid_to,
       user_id, device_category, language, country,
       lead(snapshot_date) OVER (PARTITION BY user_pseudo_id ORDER BY snapshot_date) IS NULL AS is_current
FROM v
