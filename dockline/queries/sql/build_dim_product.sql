SELECT row_number() OVER (ORDER BY feed_pos) AS product_key,
    product_card_id, product_name, product_price, product_status,
    category_id, category_name, department_id, department_name
FROM order_feed
WHERE feed_pos IN (SELECT min(feed_pos) FROM order_feed WHERE product_card_id IS NOT NULL GROUP BY product_card_id)
