SELECT order_item_id,
    coalesce(shipping_mode_name, 'UNKNOWN') AS shipping_mode_name,
    coalesce(customer_segment, 'UNKNOWN') AS customer_segment,
    coalesce(category_name, 'UNKNOWN') AS category_name,
    coalesce(origin.market, 'UNKNOWN') AS origin_market,
    coalesce(payment_type, 'UNKNOWN') AS payment_type,
    days_for_shipping_scheduled, order_item_quantity, sales, order_profit_per_order,
    order_item_discount_rate, order_item_discount,
    day_of_week AS order_day_of_week, month_number AS order_month, quarter AS order_quarter,
    coalesce(origin.market <> destination.market, false)::INT AS is_international,
    destination.market AS destination_market, delivery_status, late::INT AS is_late
FROM {{flagged_lines}}
LEFT JOIN dim_shipping_mode USING (shipping_mode_key)
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_geography origin ON origin.geography_key = order_geography_key
LEFT JOIN dim_geography destination ON destination.geography_key = customer_geography_key
LEFT JOIN dim_date ON date_key = order_date_key
WHERE delivered
