SELECT order_item_id, order_id, order_ts::DATE AS order_day,
    customer_id, customers.customer_segment, product_card_id, products.category_name,
    shipping_mode_name, order_city, market, delivery_status, sales
FROM {{first_feed_lines}}
LEFT JOIN {{build_dim_customer}} customers USING (customer_id)
LEFT JOIN {{build_dim_product}} products USING (product_card_id)
