-- Top 3 items by page views per 60-minute window sliding by 5 minutes, from the typed table.
-- Each row is copied to the 12 window ends (t // 300 + i) * 300, i = 1..12.
WITH pv AS (
  SELECT item_id, ts FROM user_behavior
  WHERE item_id IS NOT NULL AND ts IS NOT NULL AND behavior = 'pv'
), c AS (
  SELECT (ts // 300 + i) * 300 AS end_s, item_id, count(*) AS cnt
  FROM pv, range(1, 13) r(i) GROUP BY ALL
)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS INTEGER) AS rank,
       item_id, cnt
FROM c QUALIFY row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) <= 3
