STANDALONE
WITH d AS (SELECT DISTINCT * FROM ga_users),
r AS (
  SELECT *, row_number() OVER (
           PARTITION BY user_pseudo_id
           ORDER BY CAST(strptime(last_updated_date, '%Y%m%d') AS DATE) DESC,
                    user_info.last_active_timestamp_micros DESC NULLS LAST, user_id NULLS LAST, device.language NULLS LAST,
                    user_info.user_first_touch_timestamp_micros NULLS LAST, device.category NULLS LAST,
                    device.operating_system NULLS LAST, device.browser NULLS LAST, geo.country NULLS LAST,
                    geo.region NULLS LAST, geo.city NULLS LAST,
                    len(list_distinct(list_transform(audiences, lambda a: a.id)))) AS k,
         count(*) OVER (PARTITION BY user_pseudo_id) AS snapshots
  FROM d
)
SELECT user_pseudo_id, CAST(strptime(last_updated_date, '%Y%m%d') AS DATE) AS last_updated_date, user_id,
       make_timestamp(user_info.last_active_timestamp_micros) AS last_active_ts,
       make_timestamp(user_info.user_first_touch_timestamp_micros) AS first_touch_ts,
       device.category AS device_category, device.operating_system AS operating_system, device.browser AS browser,
       device.language AS language, geo.country AS country, geo.region AS region, geo.city AS city,
       CAST(len(list_distinct(list_transform(audiences, lambda a: a.id))) AS BIGINT) AS audience_count,
       CAST(snapshots AS BIGINT) AS snapshots
FROM r WHERE k = 1
