SELECT domain, value,
    (row_number() OVER (
        PARTITION BY domain ORDER BY lower(strip_accents(rtrim(value, ' '))) COLLATE en, value
    ))::INT AS position
FROM (
    SELECT 'shipping_modes' AS domain, shipping_mode_name AS value FROM dim_shipping_mode
    UNION SELECT 'segments', customer_segment FROM dim_customer
    UNION SELECT 'categories', category_name FROM dim_product
    UNION SELECT 'markets', market FROM dim_geography
    UNION SELECT 'payment_types', payment_type FROM fact_orders
)
WHERE value IS NOT NULL
