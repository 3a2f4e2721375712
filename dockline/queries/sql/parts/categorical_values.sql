-- One row per delivered line and categorical feature.
SELECT order_item_id, feature, value
FROM (
    UNPIVOT {{training_set}}
    ON shipping_mode_name, customer_segment, category_name, origin_market, payment_type
    INTO NAME feature VALUE value
)
