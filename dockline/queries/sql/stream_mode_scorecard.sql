WITH latest AS (
    SELECT *, days_for_shipping_real::INT - days_for_shipping_scheduled AS delay
    FROM order_feed
    WHERE order_item_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY order_item_id)
)
SELECT shipping_mode_name,
    count(*) AS volume,
    count(*) - count(delivery_status) AS open_lines,
    round((100 * count(*) FILTER (delay <= 0) / count(*))::DECIMAL(30, 9), 2) AS on_time_pct,
    round((100 * count(*) FILTER (delivery_status = 'Late delivery') / count(*))::DECIMAL(30, 9), 2) AS late_pct,
    round(avg(delay)::DECIMAL(30, 9), 2) AS avg_delay_days,
    sum(order_profit_per_order) AS total_profit
FROM latest
WHERE shipping_mode_name IS NOT NULL
GROUP BY shipping_mode_name
