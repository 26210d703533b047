-- Access log lines that fail a check; only the line itself is compared, not the wording of the reason.
WITH s AS (SELECT value, string_split(value, ' ') AS t FROM access_lines)
SELECT value, 'rejected' AS reason FROM s
WHERE NOT coalesce(len(t) >= 7
  AND regexp_full_match(t[4], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
  AND try_strptime(t[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL, false)
