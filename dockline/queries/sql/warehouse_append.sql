WITH new_days AS (
    SELECT date_key FROM {{build_dim_date}} EXCEPT SELECT date_key FROM dim_date
), new_lines AS (
    SELECT order_item_id FROM {{first_feed_lines}} EXCEPT SELECT order_item_id FROM fact_orders
), new_places AS (
    SELECT city, state, country, market FROM {{build_dim_geography}}
    EXCEPT SELECT city, state, country, market FROM dim_geography
), numbered (table_name, rows_before, highest, rows_added) AS (
    SELECT 'dim_customer', count(*), max(customer_key),
        (SELECT count(DISTINCT customer_id) FROM order_feed ANTI JOIN dim_customer USING (customer_id))
    FROM dim_customer
    UNION ALL
    SELECT 'dim_product', count(*), max(product_key),
        (SELECT count(DISTINCT product_card_id) FROM order_feed ANTI JOIN dim_product USING (product_card_id))
    FROM dim_product
    UNION ALL
    SELECT 'dim_shipping_mode', count(*), max(shipping_mode_key),
        (SELECT count(DISTINCT shipping_mode_name)
         FROM order_feed ANTI JOIN dim_shipping_mode USING (shipping_mode_name))
    FROM dim_shipping_mode
    UNION ALL
    SELECT 'dim_geography', count(*), max(geography_key), (SELECT count(*) FROM new_places) FROM dim_geography
), grown (table_name, rows_before, rows_added, max_key) AS (
    SELECT table_name, rows_before, rows_added, if(rows_added > 0, coalesce(highest, 0) + rows_added, highest)
    FROM numbered
    UNION ALL
    SELECT 'dim_date', count(*), (SELECT count(*) FROM new_days),
        greatest(max(date_key), (SELECT max(date_key) FROM new_days))
    FROM dim_date
    UNION ALL
    SELECT 'fact_orders', count(*), (SELECT count(*) FROM new_lines),
        greatest(max(order_item_id), (SELECT max(order_item_id) FROM new_lines))
    FROM fact_orders
)
SELECT table_name, rows_before, rows_added, rows_before + rows_added AS rows_after, max_key
FROM grown
