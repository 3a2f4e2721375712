SELECT *
FROM (
    PIVOT {{scaled_numbers}}
    ON slot_name IN (
        'days_for_shipping_scheduled', 'order_item_quantity', 'sales', 'order_profit_per_order',
        'order_item_discount_rate', 'order_item_discount', 'order_day_of_week', 'order_month', 'order_quarter',
        'is_international'
    )
    USING first(value)
    GROUP BY order_item_id
)
