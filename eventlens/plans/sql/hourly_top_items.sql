-- Top 3 items per whole UTC hour.
WITH c AS (
  SELECT (ts // 3600 + 1) * 3600 AS end_s, item_id, count(*) AS cnt FROM user_behavior
  WHERE item_id IS NOT NULL AND ts IS NOT NULL AND behavior = 'pv' GROUP BY ALL
)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS INTEGER) AS rank, item_id, cnt
FROM c QUALIFY row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) <= 3
