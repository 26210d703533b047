-- Per UTC day of creation: creates, paid and timed-out orders.
WITH e AS (
  SELECT DISTINCT event_id, user_id, event_type, ts FROM order_events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('create', 'pay')
), c AS (SELECT * FROM e WHERE event_type = 'create'),
p AS (SELECT * FROM e WHERE event_type = 'pay'),
nxt AS (
  SELECT c.user_id, c.event_id, c.ts, min({'t': p.ts, 'e': p.event_id}) AS pay
  FROM c LEFT JOIN p ON p.user_id = c.user_id AND (p.ts > c.ts OR (p.ts = c.ts AND p.event_id > c.event_id))
  GROUP BY c.user_id, c.event_id, c.ts
), o AS (
  SELECT user_id, event_id AS create_event_id, ts AS cts, pay.e AS pay_event_id, pay.t AS pts,
         coalesce(pay.t - ts < 900, false) AS paid
  FROM nxt
)
SELECT CAST(make_timestamp(cts * 1000000) AS DATE) AS day, count(*) AS creates,
       count(*) FILTER (WHERE paid) AS paid, count(*) FILTER (WHERE NOT paid) AS timed_out
FROM o GROUP BY ALL
