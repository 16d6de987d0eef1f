STANDALONE
WITH k AS (
  SELECT DISTINCT * FROM ga_events
  WHERE user_pseudo_id IS NOT NULL
    AND list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value IS NOT NULL
    AND event_timestamp >= TIMESTAMPTZ '2020-11-01 07:00:00+00' AND event_timestamp < TIMESTAMPTZ '2020-12-21 08:00:00+00'
),
e AS (
  SELECT user_pseudo_id, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         event_timestamp, batch_event_index, event_name, traffic_source.source AS ft_source,
         len(list_filter(event_params, lambda p: p.key = 'source')) > 0 AS has_src,
         list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value AS p_source,
         list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS p_medium
  FROM k
),
n AS (
  SELECT *, row_number() OVER (PARTITION BY user_pseudo_id, sid ORDER BY event_timestamp, batch_event_index NULLS LAST,
                               event_name, ft_source NULLS FIRST) AS rn
  FROM e
),
tag AS (
  SELECT user_pseudo_id, sid, p_source, p_medium FROM (
    SELECT *, row_number() OVER (PARTITION BY user_pseudo_id, sid ORDER BY rn) AS j FROM n WHERE has_src) WHERE j = 1
),
s1 AS (SELECT user_pseudo_id, sid, min(rn) AS r1 FROM n WHERE event_name = 'session_start' GROUP BY ALL),
s AS (
  SELECT s1.user_pseudo_id, s1.sid,
         bool_or(x.event_name = 'view_item' AND x.rn > s1.r1) AS viewed, bool_or(x.event_name = 'purchase') AS bought
  FROM s1 JOIN n x ON x.user_pseudo_id = s1.user_pseudo_id AND x.sid = s1.sid GROUP BY ALL
),
f AS (SELECT user_pseudo_id, sid, ft_source FROM n WHERE rn = 1),
j AS (
  SELECT CASE WHEN tag.sid IS NULL THEN '(direct)' ELSE tag.p_source END AS source,
         CASE WHEN tag.sid IS NULL THEN '(none)' ELSE tag.p_medium END AS medium,
         s.viewed, s.bought, f.ft_source
  FROM s JOIN f USING (user_pseudo_id, sid) LEFT JOIN tag USING (user_pseudo_id, sid)
)
SELECT source, medium, CAST(count(*) AS BIGINT) AS sessions, CAST(count(*) FILTER (viewed) AS BIGINT) AS view_sessions,
       CAST(count(*) FILTER (bought) AS BIGINT) AS purchase_sessions,
       CAST(count(*) FILTER (ft_source IS DISTINCT FROM source) AS BIGINT) AS first_touch_differs
FROM j GROUP BY ALL
