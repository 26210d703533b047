-- Per user and UTC day, rows of each behaviour kind and in total.
SELECT user_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day,
       count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(*) AS total
FROM user_behavior WHERE ts IS NOT NULL GROUP BY ALL
