-- The first feed row of every line that has both ids.
SELECT *
FROM {{dated_feed}}
WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL
QUALIFY feed_pos = min(feed_pos) OVER (PARTITION BY order_item_id)
