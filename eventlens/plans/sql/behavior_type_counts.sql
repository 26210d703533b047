-- Rows per UTC hour and exact behaviour value, null included.
SELECT make_timestamp((ts // 3600) * 3600 * 1000000) AS hour_start, behavior, count(*) AS cnt
FROM user_behavior WHERE ts IS NOT NULL GROUP BY ALL
