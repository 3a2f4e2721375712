SELECT count(*) AS total_order_lines,
    count(DISTINCT order_id) AS total_orders,
    round((100 * avg(otif::INT))::DECIMAL(30, 9), 2) AS otif_rate_pct,
    round((100 * avg(late::INT))::DECIMAL(30, 9), 2) AS late_delivery_rate_pct,
    round((100 * avg(cancelled::INT))::DECIMAL(30, 9), 2) AS cancellation_rate_pct,
    round(avg(delay)::DECIMAL(30, 9), 2) AS avg_transit_variance_days,
    round(stddev_pop(delay)::DECIMAL(30, 9), 2) AS stddev_transit_variance,
    sum(sales) AS total_sales,
    sum(order_profit_per_order) AS total_profit,
    round((100 * total_profit / nullif(total_sales, 0))::DECIMAL(30, 9), 2) AS overall_margin_pct
FROM {{flagged_lines}}
