-- Top 5 users by page views per 60-minute window sliding by 5 minutes.
WITH pv AS (SELECT user_id, ts FROM user_behavior WHERE ts IS NOT NULL AND behavior = 'pv'),
c AS (SELECT (ts // 300 + i) * 300 AS end_s, user_id, count(*) AS cnt FROM pv, range(1, 13) r(i) GROUP BY ALL)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, user_id) AS INTEGER) AS rank, user_id, cnt
FROM c QUALIFY row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, user_id) <= 5
