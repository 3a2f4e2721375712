SELECT order_item_id, order_id, ordered.full_date AS order_day, shipped.full_date AS shipping_day,
    year(order_day)::INT AS order_year, month(order_day)::INT AS order_month,
    customer_id, customer_segment, product_name, category_name, department_name, shipping_mode_name,
    origin.city AS origin_city, origin.country AS origin_country, origin.market AS origin_market,
    destination.city AS destination_city, destination.country AS destination_country,
    delivery_status, days_for_shipping_real, days_for_shipping_scheduled, order_item_quantity,
    sales, order_profit_per_order
FROM fact_orders
LEFT JOIN dim_date ordered ON ordered.date_key = order_date_key
LEFT JOIN dim_date shipped ON shipped.date_key = shipping_date_key
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_shipping_mode USING (shipping_mode_key)
LEFT JOIN dim_geography origin ON origin.geography_key = order_geography_key
LEFT JOIN dim_geography destination ON destination.geography_key = customer_geography_key
