WITH arrivals AS (
    SELECT coalesce(shipping_mode_name, 'UNKNOWN') AS shipping_mode_name,
        coalesce(customer_segment, 'UNKNOWN') AS customer_segment,
        coalesce(category_name, 'UNKNOWN') AS category_name,
        coalesce(market, 'UNKNOWN') AS origin_market,
        coalesce(payment_type, 'UNKNOWN') AS payment_type,
        days_for_shipping_scheduled, order_item_quantity, sales, order_profit_per_order,
        order_item_discount_rate, order_item_discount,
        isodow(order_ts) AS order_day_of_week, month(order_ts) AS order_month, quarter(order_ts) AS order_quarter,
        0 AS is_international
    FROM {{dated_feed}} ANTI JOIN fact_orders USING (order_item_id)
    WHERE order_item_id IS NOT NULL
    QUALIFY feed_pos = min(feed_pos) OVER (PARTITION BY order_item_id)
), lines AS (
    SELECT false AS is_new, to_json(base) AS line FROM {{training_set}} base
    UNION ALL
    SELECT true, to_json(arrivals) FROM arrivals
), features AS (
    SELECT unnest(['shipping_mode_name', 'customer_segment', 'category_name', 'origin_market', 'payment_type'])
        AS feature, false AS is_number
    UNION ALL
    SELECT unnest(['days_for_shipping_scheduled', 'order_item_quantity', 'sales', 'order_profit_per_order',
        'order_item_discount_rate', 'order_item_discount', 'order_day_of_week', 'order_month', 'order_quarter',
        'is_international']), true
), cells AS (
    SELECT feature, is_new, if(is_number, NULL, line ->> feature) AS level,
        if(is_number, line ->> feature, NULL)::DOUBLE AS number
    FROM lines, features
), ordered AS (
    SELECT feature, list(number ORDER BY number) AS numbers
    FROM cells WHERE NOT is_new AND number IS NOT NULL GROUP BY feature
), cuts AS (
    SELECT feature, list_distinct([numbers[(len(numbers) * tenth + 9) // 10] FOR tenth IN range(1, 10)]) AS cuts
    FROM ordered
), bins AS (
    SELECT feature, count(*) FILTER (NOT is_new) AS in_base, count(*) FILTER (is_new) AS in_new,
        greatest(in_new / nullif(sum(in_new) OVER whole, 0), 0.0001) AS a,
        greatest(in_base / nullif(sum(in_base) OVER whole, 0), 0.0001) AS b
    FROM cells LEFT JOIN cuts USING (feature)
    GROUP BY feature, level, if(number IS NULL, -1, coalesce(len([cut FOR cut IN cuts IF cut < number]), 0))
    WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, coalesce(sum(in_base), 0)::BIGINT AS base_rows, coalesce(sum(in_new), 0)::BIGINT AS new_rows,
    count(in_base) AS bins, coalesce(sum(in_new) FILTER (in_base = 0), 0)::BIGINT AS unseen_rows,
    if(base_rows > 0 AND new_rows > 0, sum((a - b) * ln(a / b)), NULL) AS psi
FROM features LEFT JOIN bins USING (feature)
GROUP BY feature
