SELECT model_name, date_trunc('week', scored_on)::DATE AS week_start,
    (row_number() OVER (
        PARTITION BY model_name, week_start ORDER BY p_late DESC, sales DESC NULLS LAST, order_item_id
    ))::INT AS position,
    order_item_id, p_late, order_id, sales, shipping_mode_name
FROM {{latest_scores}}
LEFT JOIN fact_orders USING (order_item_id)
LEFT JOIN dim_shipping_mode USING (shipping_mode_key)
WHERE p_late >= 0.3
QUALIFY position <= 10
