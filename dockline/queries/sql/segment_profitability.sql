SELECT (row_number() OVER (
        ORDER BY sum(order_profit_per_order) DESC NULLS LAST, customer_segment NULLS FIRST
    ))::INT AS position,
    customer_segment,
    count(DISTINCT order_id) AS unique_orders,
    count(DISTINCT customer_id) AS unique_customers,
    sum(sales) AS total_sales,
    sum(order_profit_per_order) AS total_profit,
    round((100 * total_profit / nullif(total_sales, 0))::DECIMAL(30, 9), 2) AS margin_pct,
    round(((1000 * total_sales)::BIGINT // unique_customers) * 0.001, 2) AS avg_sales_per_customer,
    round((100 * avg(late::INT))::DECIMAL(30, 9), 2) AS late_pct
FROM {{flagged_lines}}
JOIN dim_customer USING (customer_key)
GROUP BY customer_segment
