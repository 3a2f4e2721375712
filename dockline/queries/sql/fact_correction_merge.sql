WITH kept AS (
    SELECT COLUMNS(lambda name: NOT ends_with(name, '_key')) FROM fact_orders
), latest AS (
    SELECT order_item_id, order_id,
        order_status, delivery_status, payment_type, days_for_shipping_real, days_for_shipping_scheduled,
        late_delivery_risk, order_item_quantity, order_item_product_price, order_item_discount,
        order_item_discount_rate, order_item_total, sales, order_profit_per_order, order_item_profit_ratio,
        benefit_per_order, sales_per_customer
    FROM order_feed
    WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY order_item_id)
), updated AS (
    SELECT latest.* REPLACE (kept.order_id AS order_id) FROM latest JOIN kept USING (order_item_id)
    EXCEPT SELECT * FROM kept
)
SELECT *, 'updated' AS action FROM updated
UNION ALL
SELECT *, 'unchanged' FROM kept ANTI JOIN updated USING (order_item_id)
UNION ALL
SELECT *, 'inserted' FROM latest ANTI JOIN kept USING (order_item_id)
