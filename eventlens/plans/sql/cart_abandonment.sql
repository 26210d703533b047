-- Distinct cart additions with no purchase of the same user and item in [cart_time, cart_time + 24 h).
WITH carts AS (
  SELECT DISTINCT user_id, item_id, ts FROM user_behavior
  WHERE item_id IS NOT NULL AND ts IS NOT NULL AND behavior = 'cart'
), buys AS (
  SELECT user_id, item_id, ts FROM user_behavior WHERE item_id IS NOT NULL AND ts IS NOT NULL AND behavior = 'buy'
)
SELECT c.user_id, c.item_id, make_timestamp(c.ts * 1000000) AS cart_time FROM carts c
WHERE NOT EXISTS (SELECT 1 FROM buys b WHERE b.user_id IS NOT DISTINCT FROM c.user_id AND b.item_id = c.item_id
                  AND b.ts >= c.ts AND b.ts < c.ts + 86400)
