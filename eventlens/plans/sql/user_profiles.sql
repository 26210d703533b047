-- Per user: first and last time in any table, and counts of behaviour, logins and orders.
WITH b AS (SELECT user_id, behavior, ts FROM user_behavior),
l AS (SELECT DISTINCT event_id, user_id, login_flag, ts FROM login_events),
o AS (
  SELECT DISTINCT event_id, user_id AS name, event_type, ts, try_cast(user_id AS BIGINT) AS user_id
  FROM order_events WHERE user_id IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799
), c AS (
  SELECT user_id, name, event_id,
         coalesce((SELECT min_by(p.ts, (p.ts, p.event_id)) FROM o p WHERE p.name = c.name AND p.event_type = 'pay' AND (p.ts, p.event_id) > (c.ts, c.event_id)) - ts < 900, false) AS paid
  FROM o c WHERE event_type = 'create'
), a AS (
  SELECT user_id, ts, behavior AS kind FROM b
  UNION ALL SELECT user_id, ts, login_flag FROM l
  UNION ALL SELECT user_id, ts, 'order event' FROM o WHERE user_id::VARCHAR = name
  UNION ALL SELECT user_id, NULL, CASE WHEN paid THEN 'paid' ELSE 'unpaid' END FROM c WHERE user_id::VARCHAR = name
)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS first_seen, make_timestamp(max(ts) * 1000000) AS last_seen,
       count(*) FILTER (kind = 'pv') AS views, count(*) FILTER (kind = 'cart') AS carts, count(*) FILTER (kind = 'buy') AS purchases,
       count(*) FILTER (kind = '200') AS logins, count(*) FILTER (kind = '400') AS failed_logins,
       count(*) FILTER (kind IN ('paid', 'unpaid')) AS orders, count(*) FILTER (kind = 'unpaid') AS unpaid_orders
FROM a WHERE user_id IS NOT NULL AND (ts IS NULL AND kind IN ('paid', 'unpaid') OR ts BETWEEN -62135596800 AND 253402300799)
GROUP BY user_id
