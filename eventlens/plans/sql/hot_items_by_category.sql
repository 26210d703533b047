-- Top 3 items within each category per 60-minute window sliding by 5 minutes.
WITH pv AS (
  SELECT category_id, item_id, ts FROM user_behavior
  WHERE item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL AND behavior = 'pv'
), c AS (
  SELECT (ts // 300 + i) * 300 AS end_s, category_id, item_id, count(*) AS cnt FROM pv, range(1, 13) r(i) GROUP BY ALL
)
SELECT make_timestamp(end_s * 1000000) AS window_end, category_id,
       CAST(row_number() OVER (PARTITION BY end_s, category_id ORDER BY cnt DESC, item_id) AS INTEGER) AS rank, item_id, cnt
FROM c QUALIFY row_number() OVER (PARTITION BY end_s, category_id ORDER BY cnt DESC, item_id) <= 3
