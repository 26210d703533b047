-- Items with at least 5 views in an hour and 3 times their share of the views of the 24 hours before.
WITH h AS (
  SELECT item_id, floor(ts / 3600.0)::BIGINT AS hour, count(*) AS views FROM user_behavior
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799 GROUP BY ALL
), t AS (SELECT hour, sum(views) AS views FROM h GROUP BY hour),
j AS (
  SELECT h.hour, h.item_id, h.views,
         coalesce((SELECT sum(b.views) FROM h b WHERE b.item_id = h.item_id AND b.hour BETWEEN h.hour - 24 AND h.hour - 1), 0) AS before,
         t.views AS all_views, (SELECT sum(b.views) FROM t b WHERE b.hour BETWEEN h.hour - 24 AND h.hour - 1) AS all_before
  FROM h JOIN t ON t.hour = h.hour WHERE h.views >= 5
)
SELECT make_timestamp(hour * 3600000000) AS hour_start, item_id, views, before * all_views / all_before AS expected
FROM j WHERE all_before > 0 AND views * all_before >= 3 * before * all_views
