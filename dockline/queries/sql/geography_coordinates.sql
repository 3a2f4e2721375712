SELECT order_city AS city, order_country AS country, latitude, longitude, feed_pos AS located_at
FROM order_feed
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_city, order_country ORDER BY feed_pos) = 1
