-- Valid records behind the largest event time of earlier valid records in their partition.
WITH s AS (SELECT partition, "offset", kafka_time, string_split(value, ',') AS f FROM behavior_feed),
v AS (
  SELECT partition, "offset", kafka_time, TRY_CAST(f[5] AS BIGINT) AS ts FROM s
  WHERE len(f) >= 5
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
), m AS (
  SELECT *, max(ts) OVER (PARTITION BY partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead FROM v
)
SELECT partition, "offset", make_timestamp(ts * 1000000) AS event_time, ahead - ts AS behind_s FROM m WHERE ahead > ts
