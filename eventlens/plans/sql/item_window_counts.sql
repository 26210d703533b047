-- Page views per item and 60-minute window sliding by 5 minutes.
WITH pv AS (
  SELECT item_id, ts FROM user_behavior
  WHERE item_id IS NOT NULL AND ts IS NOT NULL AND behavior = 'pv'
)
SELECT make_timestamp((ts // 300 + i) * 300 * 1000000) AS window_end, item_id, count(*) AS cnt
FROM pv, range(1, 13) r(i) GROUP BY ALL
