-- Failures with at least 2 failures of the same user in [t - 2, t].
WITH e AS (
  SELECT DISTINCT event_id, user_id, ip, login_flag, ts FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), f AS (SELECT * FROM e WHERE login_flag = '400')
SELECT a.user_id, a.event_id, make_timestamp(a.ts * 1000000) AS event_time, count(*) AS cnt
FROM f a JOIN f b ON a.user_id = b.user_id AND b.ts BETWEEN a.ts - 2 AND a.ts
GROUP BY a.user_id, a.event_id, a.ts HAVING count(*) >= 2
