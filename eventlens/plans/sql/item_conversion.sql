-- Per item and UTC day, distinct viewing and buying users.
SELECT CAST(make_timestamp(ts * 1000000) AS DATE) AS day, item_id,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS pv_users,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buy_users
FROM user_behavior WHERE item_id IS NOT NULL AND ts IS NOT NULL AND behavior IN ('pv', 'buy') GROUP BY ALL
