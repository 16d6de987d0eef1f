STANDALONE
WITH keyed AS (
  SELECT DISTINCT * FROM ga_events
  WHERE user_pseudo_id IS NOT NULL
    AND list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value IS NOT NULL
    AND event_timestamp >= TIMESTAMPTZ '2020-11-01 07:00:00+00' AND event_timestamp < TIMESTAMPTZ '2020-12-21 08:00:00+00'
),
flat AS (
  SELECT user_pseudo_id, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         event_timestamp, batch_event_index, event_name,
         list_filter(event_params, lambda p: p.key = 'search_term')[1].value.string_value AS search_term
  FROM keyed
),
s AS (
  SELECT user_pseudo_id, sid, event_timestamp, batch_event_index,
         lower(trim(regexp_replace(search_term, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS term
  FROM flat WHERE event_name = 'view_search_results' AND search_term IS NOT NULL
),
firsts AS (
  SELECT term, user_pseudo_id, sid, count(*) AS n,
         arg_min({'t': event_timestamp, 'nul': batch_event_index IS NULL, 'i': batch_event_index},
                 {'t': event_timestamp, 'nul': batch_event_index IS NULL, 'i': batch_event_index}) AS f
  FROM s WHERE term != '' GROUP BY ALL
),
views AS (
  SELECT user_pseudo_id, sid, max({'t': event_timestamp, 'nul': batch_event_index IS NULL, 'i': batch_event_index}) AS lv
  FROM flat WHERE event_name = 'view_item' GROUP BY ALL
)
SELECT term, CAST(sum(n) AS BIGINT) AS searches, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (v.lv IS NOT NULL AND (v.lv.t > f.t OR (v.lv.t = f.t AND (
            (NOT v.lv.nul AND NOT f.nul AND v.lv.i > f.i) OR (v.lv.nul AND NOT f.nul) OR
            (v.lv.nul = f.nul AND (v.lv.i IS NOT DISTINCT FROM f.i) AND 'view_item' > 'view_search_results'))))) AS BIGINT) AS product_sessions,
       count(*) FILTER (v.lv IS NOT NULL AND (v.lv.t > f.t OR (v.lv.t = f.t AND (
            (NOT v.lv.nul AND NOT f.nul AND v.lv.i > f.i) OR (v.lv.nul AND NOT f.nul) OR
            (v.lv.nul = f.nul AND (v.lv.i IS NOT DISTINCT FROM f.i) AND 'view_item' > 'view_search_results'))))) / count(*) AS product_rate
FROM firsts LEFT JOIN views v USING (user_pseudo_id, sid)
GROUP BY term
