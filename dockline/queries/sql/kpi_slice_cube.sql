SELECT grouping(year, market, shipping_mode_name, customer_segment)::INT AS rolled_up,
    year, market, shipping_mode_name, customer_segment,
    count(*) AS lines,
    count(DISTINCT order_id) AS orders,
    round((100 * avg(otif::INT))::DECIMAL(30, 9), 2) AS otif_rate_pct,
    round((100 * avg(late::INT))::DECIMAL(30, 9), 2) AS late_pct,
    sum(sales) AS total_sales,
    sum(order_profit_per_order) AS total_profit
FROM {{flagged_lines}}
LEFT JOIN dim_date ON date_key = order_date_key
LEFT JOIN dim_geography ON geography_key = order_geography_key
LEFT JOIN dim_shipping_mode USING (shipping_mode_key)
LEFT JOIN dim_customer USING (customer_key)
GROUP BY CUBE (year, market, shipping_mode_name, customer_segment)
HAVING count(*) > 0
