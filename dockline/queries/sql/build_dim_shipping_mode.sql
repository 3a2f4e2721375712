SELECT row_number() OVER (ORDER BY min(feed_pos)) AS shipping_mode_key, shipping_mode_name
FROM order_feed
WHERE shipping_mode_name IS NOT NULL
GROUP BY shipping_mode_name
