SELECT *,
    (row_number() OVER (
        PARTITION BY year, month_number, month_name ORDER BY sales DESC NULLS LAST, category_name NULLS FIRST
    ))::INT AS position
FROM (
    SELECT year, month_number, month_name, category_name,
        count(*) AS order_lines,
        sum(order_item_quantity)::BIGINT AS units_sold,
        sum(sales) AS sales,
        sum(order_profit_per_order) AS profit
    FROM fact_orders
    JOIN dim_date ON date_key = order_date_key
    JOIN dim_product USING (product_key)
    GROUP BY ALL
)
