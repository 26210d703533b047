-- Alert sentence for each failed-login burst.
WITH e AS (
  SELECT DISTINCT event_id, user_id, ip, login_flag, ts FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), f AS (SELECT * FROM e WHERE login_flag = '400'), d AS (
  SELECT a.user_id, a.event_id, min(b.ts) + 2 AS drain FROM f a JOIN f b
    ON a.user_id = b.user_id AND b.ts BETWEEN a.ts - 2 AND a.ts GROUP BY a.user_id, a.event_id
)
SELECT user_id, make_timestamp(drain * 1000000) AS alert_time,
       '用户ID：' || user_id || '  在2秒内登录失败次数过多，请注意！' AS message
FROM d GROUP BY user_id, drain HAVING count(*) >= 2
