-- Every fact line with its delay and delivery tests, none of which is null.
SELECT *,
    days_for_shipping_real::INT - days_for_shipping_scheduled AS delay,
    coalesce(delay <= 0, false) AS on_time,
    coalesce(delay <= 0 AND delivery_status <> 'Shipping canceled', false) AS otif,
    coalesce(delivery_status = 'Late delivery', false) AS late,
    coalesce(delivery_status = 'Shipping canceled', false) AS cancelled,
    coalesce(delivery_status IN ('Late delivery', 'Advance shipping', 'Shipping on time'), false) AS delivered
FROM fact_orders
