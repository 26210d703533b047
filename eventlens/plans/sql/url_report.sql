-- Text leaderboard per window of the busiest URLs.
WITH s AS (SELECT value, string_split(value, ' ') AS t FROM access_lines),
req AS (
  SELECT t[1] AS ip, t[3] AS user_id, try_strptime(t[4], '%d/%m/%Y:%H:%M:%S') AS event_time, t[6] AS method, t[7] AS url
  FROM s
  WHERE len(t) >= 7
    AND regexp_full_match(t[4], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
    AND try_strptime(t[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
), c AS (
  SELECT (epoch(event_time)::BIGINT // 5 + i) * 5 AS end_s, url, count(*) AS cnt FROM req, range(1, 121) r(i) GROUP BY ALL
), top AS (
  SELECT end_s, url, cnt, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, url) AS rk FROM c QUALIFY rk <= 5
)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       repeat('+', 18) || chr(10) || '时间： ' || strftime(make_timestamp(end_s * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No' || rk || ': URL : ' || url || '流量 ： ' || cnt || chr(10), '' ORDER BY rk)
       || repeat('+', 20) || chr(10) AS report
FROM top GROUP BY end_s
