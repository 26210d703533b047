-- One typed row per order event with a user and a time.
SELECT DISTINCT event_id, user_id, event_type, make_timestamp(ts * 1000000) AS event_time
FROM order_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
