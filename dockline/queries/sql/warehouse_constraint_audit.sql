SELECT *
FROM (
    SELECT 'dim_date', 'primary_key', 'date_key', count(*),
        count(*) - count(DISTINCT date_key), NULL
    FROM dim_date
    UNION ALL
    SELECT 'dim_customer', 'primary_key', 'customer_key', count(*),
        count(*) - count(DISTINCT customer_key), NULL
    FROM dim_customer
    UNION ALL
    SELECT 'dim_product', 'primary_key', 'product_key', count(*),
        count(*) - count(DISTINCT product_key), NULL
    FROM dim_product
    UNION ALL
    SELECT 'dim_geography', 'primary_key', 'geography_key', count(*),
        count(*) - count(DISTINCT geography_key), NULL
    FROM dim_geography
    UNION ALL
    SELECT 'dim_shipping_mode', 'primary_key', 'shipping_mode_key', count(*),
        count(*) - count(DISTINCT shipping_mode_key), NULL
    FROM dim_shipping_mode
    UNION ALL
    SELECT 'fact_orders', 'primary_key', 'order_item_id', count(*),
        count(*) - count(DISTINCT order_item_id), NULL
    FROM fact_orders
    UNION ALL
    SELECT 'dim_customer', 'unique', 'customer_id', count(*),
        count(*) - count(DISTINCT [customer_id]), NULL
    FROM dim_customer
    UNION ALL
    SELECT 'dim_product', 'unique', 'product_card_id', count(*),
        count(*) - count(DISTINCT [product_card_id]), NULL
    FROM dim_product
    UNION ALL
    SELECT 'dim_shipping_mode', 'unique', 'shipping_mode_name', count(*),
        count(*) - count(DISTINCT [shipping_mode_name]), NULL
    FROM dim_shipping_mode
    UNION ALL
    SELECT 'dim_geography', 'unique', 'city,state,country,market', count(*),
        count(*) - count(DISTINCT [city, state, country, market]), NULL
    FROM dim_geography
    UNION ALL
    SELECT 'dim_customer', 'not_null', 'customer_id', count(*),
        count(*) FILTER (customer_id IS NULL), NULL
    FROM dim_customer
    UNION ALL
    SELECT 'dim_product', 'not_null', 'product_card_id', count(*),
        count(*) FILTER (product_card_id IS NULL), NULL
    FROM dim_product
    UNION ALL
    SELECT 'dim_shipping_mode', 'not_null', 'shipping_mode_name', count(*),
        count(*) FILTER (shipping_mode_name IS NULL), NULL
    FROM dim_shipping_mode
    UNION ALL
    SELECT 'dim_date', 'not_null', 'full_date', count(*),
        count(*) FILTER (full_date IS NULL), NULL
    FROM dim_date
    UNION ALL
    SELECT 'fact_orders', 'not_null', 'order_id', count(*),
        count(*) FILTER (order_id IS NULL), NULL
    FROM fact_orders
    UNION ALL
    SELECT 'fact_orders', 'foreign_key', 'order_date_key', (SELECT count(*) FROM fact_orders),
        count(order_date_key), count(DISTINCT order_date_key)
    FROM fact_orders ANTI JOIN dim_date ON dim_date.date_key = fact_orders.order_date_key
    UNION ALL
    SELECT 'fact_orders', 'foreign_key', 'shipping_date_key', (SELECT count(*) FROM fact_orders),
        count(shipping_date_key), count(DISTINCT shipping_date_key)
    FROM fact_orders ANTI JOIN dim_date ON dim_date.date_key = fact_orders.shipping_date_key
    UNION ALL
    SELECT 'fact_orders', 'foreign_key', 'customer_key', (SELECT count(*) FROM fact_orders),
        count(customer_key), count(DISTINCT customer_key)
    FROM fact_orders ANTI JOIN dim_customer ON dim_customer.customer_key = fact_orders.customer_key
    UNION ALL
    SELECT 'fact_orders', 'foreign_key', 'product_key', (SELECT count(*) FROM fact_orders),
        count(product_key), count(DISTINCT product_key)
    FROM fact_orders ANTI JOIN dim_product ON dim_product.product_key = fact_orders.product_key
    UNION ALL
    SELECT 'fact_orders', 'foreign_key', 'order_geography_key', (SELECT count(*) FROM fact_orders),
        count(order_geography_key), count(DISTINCT order_geography_key)
    FROM fact_orders ANTI JOIN dim_geography ON dim_geography.geography_key = fact_orders.order_geography_key
    UNION ALL
    SELECT 'fact_orders', 'foreign_key', 'customer_geography_key', (SELECT count(*) FROM fact_orders),
        count(customer_geography_key), count(DISTINCT customer_geography_key)
    FROM fact_orders ANTI JOIN dim_geography ON dim_geography.geography_key = fact_orders.customer_geography_key
    UNION ALL
    SELECT 'fact_orders', 'foreign_key', 'shipping_mode_key', (SELECT count(*) FROM fact_orders),
        count(shipping_mode_key), count(DISTINCT shipping_mode_key)
    FROM fact_orders ANTI JOIN dim_shipping_mode ON dim_shipping_mode.shipping_mode_key = fact_orders.shipping_mode_key
) checks (table_name, constraint_type, column_name, checked_rows, violations, missing_keys)
