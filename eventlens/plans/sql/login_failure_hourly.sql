-- Per UTC hour: attempts, failures, successes and distinct failing users.
WITH e AS (
  SELECT DISTINCT event_id, user_id, ip, login_flag, ts FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), f AS (SELECT * FROM e WHERE login_flag = '400')
SELECT make_timestamp((ts // 3600) * 3600 * 1000000) AS hour_start, count(*) AS attempts,
       count(*) FILTER (WHERE login_flag = '400') AS failures, count(*) FILTER (WHERE login_flag = '200') AS successes,
       count(DISTINCT user_id) FILTER (WHERE login_flag = '400') AS failing_users
FROM e GROUP BY ALL
