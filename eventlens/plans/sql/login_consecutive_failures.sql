-- Failures whose very next attempt of the same user, in (ts, event_id) order, also fails less than 2 s later.
WITH e AS (
  SELECT DISTINCT event_id, user_id, ip, login_flag, ts FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), f AS (SELECT * FROM e WHERE login_flag = '400'), s AS (
  SELECT *, lead(event_id) OVER w AS n_id, lead(ts) OVER w AS n_ts, lead(login_flag) OVER w AS n_flag
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
)
SELECT user_id, ip, login_flag, make_timestamp(ts * 1000000) AS first_time, make_timestamp(n_ts * 1000000) AS second_time,
       event_id AS first_event_id, n_id AS second_event_id
FROM s WHERE login_flag = '400' AND n_flag = '400' AND n_ts - ts < 2
