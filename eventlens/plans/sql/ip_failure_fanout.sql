-- Per client address and UTC hour: failures and distinct failing users.
WITH f AS (
  SELECT DISTINCT event_id, user_id, ip, ts FROM login_events
  WHERE ip IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL AND login_flag = '400'
)
SELECT ip, make_timestamp((ts // 3600) * 3600 * 1000000) AS hour_start, count(*) AS failures, count(DISTINCT user_id) AS users
FROM f GROUP BY ALL
