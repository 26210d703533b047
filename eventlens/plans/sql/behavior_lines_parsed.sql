-- Valid behaviour CSV lines as typed rows.
WITH s AS (SELECT string_split(value, ',') AS f FROM behavior_lines)
SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id,
       TRY_CAST(f[3] AS INTEGER) AS category_id, f[4] AS behavior,
       make_timestamp(TRY_CAST(f[5] AS BIGINT) * 1000000) AS event_time
FROM s
WHERE len(f) >= 5
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
