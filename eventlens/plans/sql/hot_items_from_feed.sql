-- Top 3 items per 60-minute window sliding by 5 minutes, from the valid lines of the HotItem feed.
WITH s AS (SELECT string_split(value, ',') AS f FROM behavior_feed),
pv AS (
  SELECT TRY_CAST(f[2] AS BIGINT) AS item_id, TRY_CAST(f[5] AS BIGINT) AS ts FROM s
  WHERE len(f) >= 5 AND f[4] = 'pv'
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
), c AS (
  SELECT (ts // 300 + i) * 300 AS end_s, item_id, count(*) AS cnt FROM pv, range(1, 13) r(i) GROUP BY ALL
)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS INTEGER) AS rank, item_id, cnt
FROM c QUALIFY row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) <= 3
