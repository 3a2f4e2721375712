SELECT row_number() OVER (ORDER BY feed_pos) AS customer_key,
    customer_id, customer_segment, customer_city, customer_state, customer_country, customer_zipcode
FROM order_feed
WHERE feed_pos IN (SELECT min(feed_pos) FROM order_feed WHERE customer_id IS NOT NULL GROUP BY customer_id)
