SELECT *, row_number() OVER (ORDER BY profit_after_late_cost, customer_id) AS position
FROM (
    SELECT customer_id, customer_segment,
        count(DISTINCT order_id) AS orders,
        count(*) AS lines,
        count(*) FILTER (late) AS late_lines,
        coalesce(sum(sales), 0) AS total_sales,
        coalesce(sum(order_profit_per_order), 0) AS total_profit,
        total_profit - 150 * late_lines AS profit_after_late_cost
    FROM {{flagged_lines}}
    JOIN dim_customer USING (customer_key)
    GROUP BY customer_id, customer_segment
)
