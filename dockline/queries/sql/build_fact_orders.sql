WITH places AS (SELECT geography_key, [city, state, country, market] AS place FROM {{build_dim_geography}})
SELECT order_item_id, order_id, order_date_key, shipping_date_key, customer_key, product_key,
    origin.geography_key AS order_geography_key, destination.geography_key AS customer_geography_key,
    shipping_mode_key,
    order_status, delivery_status, payment_type, days_for_shipping_real, days_for_shipping_scheduled,
    late_delivery_risk, order_item_quantity, order_item_product_price, order_item_discount,
    order_item_discount_rate, order_item_total, sales, order_profit_per_order, order_item_profit_ratio,
    benefit_per_order, sales_per_customer
FROM {{first_feed_lines}}
LEFT JOIN (SELECT customer_id, customer_key FROM {{build_dim_customer}}) USING (customer_id)
LEFT JOIN (SELECT product_card_id, product_key FROM {{build_dim_product}}) USING (product_card_id)
LEFT JOIN {{build_dim_shipping_mode}} USING (shipping_mode_name)
JOIN places origin ON origin.place IS NOT DISTINCT FROM [order_city, order_state, order_country, market]
JOIN places destination
    ON destination.place IS NOT DISTINCT FROM [customer_city, customer_state, customer_country, market]
