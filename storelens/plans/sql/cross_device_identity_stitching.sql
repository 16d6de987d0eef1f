STANDALONE
WITH RECURSIVE pairs AS (
  SELECT user_pseudo_id, user_id FROM ga_events UNION ALL SELECT user_pseudo_id, user_id FROM ga_users
),
e AS (SELECT DISTINCT user_pseudo_id AS b, user_id AS c FROM pairs WHERE user_pseudo_id IS NOT NULL AND user_id IS NOT NULL),
nodes AS (SELECT DISTINCT user_pseudo_id AS b FROM pairs WHERE user_pseudo_id IS NOT NULL),
reach(src, b) AS (
  SELECT b, b FROM nodes
  UNION
  SELECT r.src, e2.b FROM reach r JOIN e e1 ON e1.b = r.b JOIN e e2 ON e2.c = e1.c
),
comp AS (SELECT src, min(b) AS identity_id, count(DISTINCT b) AS browsers FROM reach GROUP BY src),
cust AS (SELECT r.src, count(DISTINCT e.c) AS customer_ids FROM reach r JOIN e ON e.b = r.b GROUP BY r.src)
SELECT comp.src AS user_pseudo_id, identity_id, CAST(browsers AS BIGINT) AS browsers,
       CAST(coalesce(customer_ids, 0) AS BIGINT) AS customer_ids
FROM comp LEFT JOIN cust USING (src)
