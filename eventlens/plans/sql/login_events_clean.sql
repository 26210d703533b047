-- One typed row per login event with a user and a time.
SELECT DISTINCT event_id, user_id, ip, login_flag, make_timestamp(ts * 1000000) AS event_time
FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
