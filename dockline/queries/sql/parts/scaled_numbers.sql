-- One row per usable line and numeric feature, with its slot and scaled value.
WITH listed AS (
    SELECT order_item_id, [
        days_for_shipping_scheduled, order_item_quantity, sales, order_profit_per_order, order_item_discount_rate,
        order_item_discount, order_day_of_week, order_month, order_quarter, is_international
    ]::DOUBLE[] AS numbers
    FROM {{training_set}}
), spread AS (
    SELECT order_item_id, unnest(range(10))::INT AS slot, unnest(numbers) AS number, unnest([
        'days_for_shipping_scheduled', 'order_item_quantity', 'sales', 'order_profit_per_order',
        'order_item_discount_rate', 'order_item_discount', 'order_day_of_week', 'order_month', 'order_quarter',
        'is_international'
    ]) AS slot_name
    FROM listed
    WHERE list_count(numbers) = 10
)
SELECT order_item_id, slot, slot_name,
    CASE
        WHEN min(number) OVER feature = max(number) OVER feature THEN 0
        ELSE (number - avg(number) OVER feature) / stddev_pop(number) OVER feature
    END AS value
FROM spread
WINDOW feature AS (PARTITION BY slot)
