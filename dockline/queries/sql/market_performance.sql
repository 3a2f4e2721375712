SELECT (row_number() OVER (ORDER BY count(*) DESC, market NULLS FIRST))::INT AS position,
    market,
    count(*) AS volume,
    round((100 * avg(otif::INT))::DECIMAL(30, 9), 2) AS otif_rate_pct,
    round(avg(delay)::DECIMAL(30, 9), 2) AS avg_delay_days,
    sum(sales) AS total_sales,
    sum(order_profit_per_order) AS total_profit,
    round((100 * total_profit / nullif(total_sales, 0))::DECIMAL(30, 9), 2) AS margin_pct
FROM {{flagged_lines}}
JOIN dim_geography ON geography_key = order_geography_key
GROUP BY market
