SELECT (row_number() OVER (ORDER BY count(*) DESC, shipping_mode_name))::INT AS position,
    shipping_mode_name,
    count(*) AS volume,
    round((100 * avg(on_time::INT))::DECIMAL(30, 9), 2) AS on_time_pct,
    round(avg(days_for_shipping_real)::DECIMAL(30, 9), 2) AS avg_actual_days,
    round(avg(days_for_shipping_scheduled)::DECIMAL(30, 9), 2) AS avg_scheduled_days,
    round(avg(delay)::DECIMAL(30, 9), 2) AS avg_delay_days,
    round((100 * avg(late::INT))::DECIMAL(30, 9), 2) AS late_pct,
    sum(order_profit_per_order) AS total_profit,
    round(avg(order_item_profit_ratio)::DECIMAL(30, 12), 4) AS avg_profit_ratio
FROM {{flagged_lines}}
JOIN dim_shipping_mode USING (shipping_mode_key)
GROUP BY shipping_mode_name
