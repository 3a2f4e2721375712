WITH feed AS (SELECT *, min(feed_pos) OVER (PARTITION BY order_item_id) AS first_of_id FROM {{dated_feed}})
SELECT *
FROM (
    SELECT 'not_null', 'order_item_id', count(*), min(feed_pos)
    FROM feed WHERE order_item_id IS NULL
    UNION ALL
    SELECT 'not_null', 'order_id', count(*), min(feed_pos)
    FROM feed WHERE order_id IS NULL
    UNION ALL
    SELECT 'not_null', 'customer_id', count(*), min(feed_pos)
    FROM feed WHERE customer_id IS NULL
    UNION ALL
    SELECT 'not_null', 'product_card_id', count(*), min(feed_pos)
    FROM feed WHERE product_card_id IS NULL
    UNION ALL
    SELECT 'unique', 'order_item_id', count(*), min(feed_pos)
    FROM feed WHERE order_item_id IS NOT NULL AND feed_pos > first_of_id
    UNION ALL
    SELECT 'date', 'order_date', count(*), min(feed_pos)
    FROM feed WHERE order_date IS NOT NULL AND order_ts IS NULL
    UNION ALL
    SELECT 'date', 'shipping_date', count(*), min(feed_pos)
    FROM feed WHERE shipping_date IS NOT NULL AND shipping_ts IS NULL
    UNION ALL
    SELECT 'width', 'shipping_mode_name', count(*), min(feed_pos)
    FROM feed WHERE length(shipping_mode_name) > 50
    UNION ALL
    SELECT 'width', 'customer_segment', count(*), min(feed_pos)
    FROM feed WHERE length(customer_segment) > 50
    UNION ALL
    SELECT 'width', 'customer_city', count(*), min(feed_pos)
    FROM feed WHERE length(customer_city) > 100
    UNION ALL
    SELECT 'width', 'customer_state', count(*), min(feed_pos)
    FROM feed WHERE length(customer_state) > 50
    UNION ALL
    SELECT 'width', 'customer_country', count(*), min(feed_pos)
    FROM feed WHERE length(customer_country) > 50
    UNION ALL
    SELECT 'width', 'customer_zipcode', count(*), min(feed_pos)
    FROM feed WHERE length(customer_zipcode) > 20
    UNION ALL
    SELECT 'width', 'market', count(*), min(feed_pos)
    FROM feed WHERE length(market) > 50
    UNION ALL
    SELECT 'width', 'order_region', count(*), min(feed_pos)
    FROM feed WHERE length(order_region) > 100
    UNION ALL
    SELECT 'width', 'order_country', count(*), min(feed_pos)
    FROM feed WHERE length(order_country) > 100
    UNION ALL
    SELECT 'width', 'order_state', count(*), min(feed_pos)
    FROM feed WHERE length(order_state) > 100
    UNION ALL
    SELECT 'width', 'order_city', count(*), min(feed_pos)
    FROM feed WHERE length(order_city) > 100
    UNION ALL
    SELECT 'width', 'product_name', count(*), min(feed_pos)
    FROM feed WHERE length(product_name) > 255
    UNION ALL
    SELECT 'width', 'category_name', count(*), min(feed_pos)
    FROM feed WHERE length(category_name) > 100
    UNION ALL
    SELECT 'width', 'department_name', count(*), min(feed_pos)
    FROM feed WHERE length(department_name) > 100
    UNION ALL
    SELECT 'width', 'order_status', count(*), min(feed_pos)
    FROM feed WHERE length(order_status) > 50
    UNION ALL
    SELECT 'width', 'delivery_status', count(*), min(feed_pos)
    FROM feed WHERE length(delivery_status) > 50
    UNION ALL
    SELECT 'width', 'payment_type', count(*), min(feed_pos)
    FROM feed WHERE length(payment_type) > 50
) checks (rule, column_name, violations, first_feed_pos)
