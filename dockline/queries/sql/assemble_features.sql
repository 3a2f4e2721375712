WITH numbers AS {{scaled_numbers}}, indicators AS (
    SELECT order_item_id,
        (9 + dense_rank() OVER (
            ORDER BY list_position(
                ['shipping_mode_name', 'customer_segment', 'category_name', 'origin_market', 'payment_type'], feature
            ), value
        ))::INT,
        feature || '=' || value,
        1
    FROM {{categorical_values}}
    SEMI JOIN numbers USING (order_item_id)
)
SELECT *, max(slot) OVER () + 1 AS vector_size
FROM (SELECT * FROM numbers UNION ALL SELECT * FROM indicators)
