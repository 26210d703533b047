-- Failures with at least 2 failures from the same address in [t - 2, t], and the distinct users behind them.
WITH f AS (
  SELECT DISTINCT event_id, user_id, ip, ts FROM login_events
  WHERE ip IS NOT NULL AND ts IS NOT NULL AND login_flag = '400'
)
SELECT a.ip, a.event_id, make_timestamp(a.ts * 1000000) AS event_time, count(*) AS cnt, count(DISTINCT b.user_id) AS users
FROM f a JOIN f b ON a.ip = b.ip AND b.ts BETWEEN a.ts - 2 AND a.ts
GROUP BY a.ip, a.event_id, a.ts HAVING count(*) >= 2
