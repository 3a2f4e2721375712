SELECT order_item_id, delay AS delay_days, on_time::INT AS is_on_time, otif::INT AS is_otif,
    late::INT AS is_late, cancelled::INT AS is_cancelled
FROM {{flagged_lines}}
