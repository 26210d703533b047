-- Top 5 URLs per 10-minute window sliding by 5 seconds; each request is copied to its 120 window ends.
WITH s AS (SELECT value, string_split(value, ' ') AS t FROM access_lines),
req AS (
  SELECT t[1] AS ip, t[3] AS user_id, try_strptime(t[4], '%d/%m/%Y:%H:%M:%S') AS event_time, t[6] AS method, t[7] AS url
  FROM s
  WHERE len(t) >= 7
    AND regexp_full_match(t[4], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
    AND try_strptime(t[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
), c AS (
  SELECT (epoch(event_time)::BIGINT // 5 + i) * 5 AS end_s, url, count(*) AS cnt FROM req, range(1, 121) r(i) GROUP BY ALL
)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, url) AS INTEGER) AS rank, url, cnt
FROM c QUALIFY row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, url) <= 5
