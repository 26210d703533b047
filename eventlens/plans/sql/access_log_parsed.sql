-- Valid access log lines as typed requests; times are read as UTC whatever the zone token says.
WITH s AS (SELECT value, string_split(value, ' ') AS t FROM access_lines),
req AS (
  SELECT t[1] AS ip, t[3] AS user_id, try_strptime(t[4], '%d/%m/%Y:%H:%M:%S') AS event_time, t[6] AS method, t[7] AS url
  FROM s
  WHERE len(t) >= 7
    AND regexp_full_match(t[4], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
    AND try_strptime(t[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
)
SELECT ip, user_id, event_time, method, url FROM req
