-- Top 10 items per UTC day.
WITH c AS (
  SELECT CAST(make_timestamp(ts * 1000000) AS DATE) AS day, item_id, count(*) AS cnt FROM user_behavior
  WHERE item_id IS NOT NULL AND ts IS NOT NULL AND behavior = 'pv' GROUP BY ALL
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY cnt DESC, item_id) AS INTEGER) AS rank, item_id, cnt
FROM c QUALIFY row_number() OVER (PARTITION BY day ORDER BY cnt DESC, item_id) <= 10
