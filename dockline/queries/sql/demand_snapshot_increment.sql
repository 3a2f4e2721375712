WITH categories AS (
    SELECT product_card_id, category_name FROM dim_product
    UNION ALL
    SELECT product_card_id, category_name FROM {{build_dim_product}} ANTI JOIN dim_product USING (product_card_id)
), counted AS (
    SELECT year, month_number, month_name, category_name, false AS is_new,
        order_item_quantity, sales, order_profit_per_order
    FROM fact_orders
    JOIN dim_date ON date_key = order_date_key
    JOIN dim_product USING (product_key)
    UNION ALL
    SELECT year(order_ts)::SMALLINT, month(order_ts)::SMALLINT, monthname(order_ts), categories.category_name, true,
        order_item_quantity, sales, order_profit_per_order
    FROM {{first_feed_lines}}
    JOIN categories USING (product_card_id)
    WHERE order_ts IS NOT NULL AND order_item_id NOT IN (SELECT order_item_id FROM fact_orders)
)
SELECT year, month_number, month_name, category_name,
    count(*) AS order_lines,
    count(*) FILTER (is_new) AS added_lines,
    sum(order_item_quantity)::BIGINT AS units_sold,
    sum(sales) AS sales,
    sum(order_profit_per_order) AS profit
FROM counted
GROUP BY ALL
